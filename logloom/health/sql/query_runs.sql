SELECT family, request_id, s.user_name, s.session_id, s.logged_at AS started_at,
       min(m.logged_at) FILTER (m.role = 'detail') AS compiled_at,
       min(m.logged_at) FILTER (m.role IN ('completion', 'failure')) AS ended_at,
       CASE WHEN bool_or(m.role = 'failure') THEN 'failed'
            WHEN bool_or(m.role = 'completion') THEN 'completed' ELSE 'unfinished' END AS status,
       min(json_text(m.doc, 'Error')) FILTER (m.role = 'failure' AND m.nth = 1) AS error,
       date_diff('ms', compiled_at, ended_at) AS duration_ms
FROM roles s JOIN roles m USING (family, request_id)
WHERE family <> 'save' AND s.role = 'start' AND s.nth = 1
GROUP BY family, request_id, s.user_name, s.session_id, s.logged_at
