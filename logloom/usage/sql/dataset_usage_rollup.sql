WITH fetches AS (
    SELECT request_id, user_name, contexts[1] AS context
    FROM (SELECT *, json_list(doc, 'Context') AS contexts FROM entries)
    WHERE kind = 'dataset_compiled' AND request_id IS NOT NULL AND len(contexts) > 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at NULLS LAST, entry_id) = 1
)
SELECT CASE grouping(category, name) WHEN 0 THEN 'dataset' WHEN 1 THEN 'category' ELSE 'total' END
           AS grain,
       category, name, count(*) AS fetches, count(DISTINCT user_name) AS users,
       count(*) FILTER (failed) AS failed_fetches, coalesce(sum(fetched), 0)::BIGINT AS records
FROM (
    SELECT user_name, json_text(context, 'DatasetQuery.Category') AS category,
           json_text(context, 'DatasetQuery.Name') AS name,
           request_id IN (SELECT request_id FROM entries WHERE kind = 'dataset_failed') AS failed,
           (SELECT max(json_int(doc, 'Records')) FROM entries c
            WHERE kind = 'dataset_complete' AND c.request_id = f.request_id) AS fetched
    FROM fetches f
)
GROUP BY ROLLUP (category, name) HAVING count(*) > 0
