WITH RECURSIVE
seen AS (
    SELECT DISTINCT session_id, connection_id, user_name FROM usage_log WHERE session_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.session_id AS near, b.session_id AS far
    FROM seen a JOIN seen b USING (connection_id)
),
reach(session_id, near) AS (
    SELECT session_id, session_id FROM seen
    UNION SELECT session_id, far FROM reach JOIN links USING (near)
),
members AS (SELECT session_id, min(near) AS group_id FROM reach GROUP BY ALL)
FROM members JOIN (
    SELECT group_id, count(DISTINCT session_id) AS group_sessions,
           count(DISTINCT lower(user_name)) AS group_users
    FROM members JOIN seen USING (session_id) GROUP BY ALL
) USING (group_id)
