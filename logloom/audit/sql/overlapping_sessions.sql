WITH spans AS (
    SELECT user_name, session_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
           count(DISTINCT request_id) AS requests, count(DISTINCT connection_id) AS connections
    FROM timed WHERE user_name IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM spans o
           WHERE o.user_name = s.user_name AND o.session_id <> s.session_id
             AND o.started_at <= s.ended_at AND s.started_at <= o.ended_at) AS overlap_count
FROM spans s
