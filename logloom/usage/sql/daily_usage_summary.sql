WITH calendar AS (
    SELECT unnest(generate_series(min(logged_at)::DATE, max(logged_at)::DATE, INTERVAL 1 DAY))::DATE
        AS log_date
    FROM timed
)
SELECT log_date, count(DISTINCT user_name) AS users,
       (SELECT count(DISTINCT r.user_name) FROM usage_log r
        WHERE r.logged_at::DATE BETWEEN log_date - 27 AND log_date) AS users_28d,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT request_id) FILTER (kind = 'login') AS logins,
       count(DISTINCT request_id) FILTER (kind = 'unauthorized') AS refusals,
       count(DISTINCT request_id) FILTER (kind = 'count_start') AS count_queries,
       count(DISTINCT request_id) FILTER (kind = 'dataset_start') AS dataset_queries,
       count(DISTINCT request_id) FILTER (kind = 'redcap_export') AS exports
FROM calendar LEFT JOIN timed ON logged_at::DATE = log_date GROUP BY log_date
