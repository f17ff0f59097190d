WITH steps AS (
    SELECT session_id, request_id, logged_at, coalesce(used, []) AS now
    FROM timed
    LEFT JOIN (SELECT entry_id, list_sort(list(DISTINCT concept_id)) AS used FROM uses GROUP BY ALL)
        USING (entry_id)
    WHERE kind = 'count_start' AND doc IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, logged_at ORDER BY entry_id) = 1
)
SELECT session_id, step_no::INTEGER AS step_no, request_id, logged_at,
       [id FOR id IN now IF NOT list_contains(earlier, id)] AS added,
       [id FOR id IN earlier IF NOT list_contains(now, id)] AS removed,
       (len(now) - len(added))::INTEGER AS kept
FROM (
    SELECT *, row_number() OVER in_order AS step_no, lag(now, 1, []) OVER in_order AS earlier
    FROM steps WINDOW in_order AS (PARTITION BY session_id ORDER BY logged_at)
)
