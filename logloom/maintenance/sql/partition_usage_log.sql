SELECT coalesce(kind, 'other') AS event_kind, logged_at::DATE AS log_date, count(*) AS entries,
       count(DISTINCT request_id) AS requests,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM entries GROUP BY ALL
