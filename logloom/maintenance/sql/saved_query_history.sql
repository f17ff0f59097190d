WITH versions AS (
    FROM saves WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, version ORDER BY logged_at, entry_id) = 1
)
SELECT query_id, version, name, category, user_name AS saved_by, logged_at AS valid_from,
       least(replaced_at, deleted_at) AS valid_to,
       CASE valid_to WHEN deleted_at THEN 'delete' WHEN replaced_at THEN 'new_version' END
           AS ended_by
FROM (
    SELECT *, lead(logged_at) OVER (PARTITION BY query_id ORDER BY logged_at, version) replaced_at,
           (SELECT min(d.logged_at) FROM deletes d
            WHERE d.query_id = v.query_id AND d.logged_at >= v.logged_at) AS deleted_at
    FROM versions v
)
