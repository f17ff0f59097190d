WITH paths AS (
    SELECT session_id, ['begin'] || list(kind ORDER BY logged_at, kind) || ['end'] AS path
    FROM (SELECT DISTINCT session_id, logged_at, kind FROM actions)
    WHERE session_id IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL
)
SELECT from_kind, to_kind, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       transitions / sum(transitions) OVER (PARTITION BY from_kind) AS probability
FROM (SELECT session_id, unnest(path[:-2]) AS from_kind, unnest(path[2:]) AS to_kind FROM paths)
GROUP BY from_kind, to_kind
