SELECT lower(user_name) AS user_key, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       count(DISTINCT logged_at::DATE) AS active_days, count(DISTINCT session_id) AS sessions,
       count(DISTINCT request_id) FILTER (kind = 'hints_search') AS searches,
       count(DISTINCT request_id) FILTER (kind = 'count_start') AS count_queries,
       count(DISTINCT request_id) FILTER (kind = 'dataset_start') AS dataset_queries,
       count(DISTINCT request_id) FILTER (kind = 'demographics_start') AS demographics_queries,
       count(DISTINCT request_id) FILTER (kind = 'save_start') AS saves,
       count(DISTINCT request_id) FILTER (kind = 'redcap_export') AS exports,
       ((max(last_seen) OVER ())::DATE - last_seen::DATE)::INTEGER AS idle_days
FROM timed WHERE user_name IS NOT NULL GROUP BY user_key
