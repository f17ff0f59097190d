WITH fetches AS (
    SELECT *, json_int(doc, 'Records') AS fetched FROM timed
    WHERE kind = 'dataset_complete' AND user_name IS NOT NULL AND request_id IS NOT NULL
      AND fetched IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, entry_id) = 1
),
daily AS (
    SELECT user_name, logged_at::DATE AS log_date, sum(fetched)::BIGINT AS records
    FROM fetches GROUP BY ALL
)
SELECT d.user_name, d.log_date, d.records, count(b.records)::INTEGER AS baseline_days,
       avg(b.records) AS baseline_mean,
       baseline_days >= 3 AND d.records * baseline_days > 5 * sum(b.records) AS is_outlier
FROM daily d
LEFT JOIN daily b ON b.user_name = d.user_name AND d.log_date - b.log_date BETWEEN 1 AND 28
GROUP BY d.user_name, d.log_date, d.records
