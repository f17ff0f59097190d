WITH RECURSIVE
members AS (SELECT DISTINCT session_id, concept_id FROM uses WHERE session_id IS NOT NULL),
total AS (SELECT count(DISTINCT session_id) AS baskets FROM members),
held(session_id, ids) AS (
    SELECT session_id, [concept_id] FROM members
    UNION ALL
    SELECT session_id, ids || [concept_id] FROM held JOIN members USING (session_id)
    WHERE concept_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, concept_id) >= greatest(3, 0.002 * (FROM total))
)
SELECT array_to_string(ids, ',') AS concept_ids, len(ids)::INTEGER AS set_size,
       count(*) AS sessions, sessions / (FROM total) AS support
FROM held WHERE len(ids) > 1 GROUP BY ids
