WITH RECURSIVE
stages(stage_no, event_kind) AS (
    VALUES (1, 'login'), (2, 'hints_search'), (3, 'count_start'), (4, 'dataset_start'),
           (5, 'redcap_export')
),
reached(stage_no, session_id, entered_at, reached_at) AS (
    SELECT 1, session_id, min(logged_at), min(logged_at)
    FROM timed WHERE kind = 'login' AND session_id IS NOT NULL GROUP BY session_id
    UNION ALL
    SELECT s.stage_no, session_id, entered_at, min(logged_at)
    FROM reached r JOIN stages s ON s.stage_no = r.stage_no + 1 JOIN timed USING (session_id)
    WHERE kind = event_kind AND logged_at > reached_at GROUP BY ALL
)
SELECT stage_no, event_kind, count(session_id) AS sessions,
       sessions / nullif(max(sessions) OVER (), 0) AS share_of_first,
       avg(epoch_us(reached_at) - epoch_us(entered_at)) / 1e6 AS mean_seconds
FROM stages LEFT JOIN reached USING (stage_no) GROUP BY stage_no, event_kind
