WITH queried AS (
    SELECT concept_id, count(DISTINCT request_id) AS queries, count(DISTINCT user_name) AS users,
           count(DISTINCT request_id) FILTER (json_flag(panel, 'IncludePanel') IS FALSE
               OR json_flag(sub_panel, 'IncludeSubPanel') IS FALSE) AS excluding_queries,
           max(logged_at) AS last_used_at
    FROM uses WHERE request_id IS NOT NULL GROUP BY concept_id
),
browsed AS (
    SELECT json_uuid(doc, 'Parent') AS concept_id, count(DISTINCT request_id) AS expansions
    FROM entries WHERE kind = 'concept_children' AND request_id IS NOT NULL GROUP BY ALL
)
SELECT concept_id, concepts.concept_id IS NOT NULL AS in_tree, concept_name,
       coalesce(queries, 0) AS queries, coalesce(users, 0) AS users,
       coalesce(excluding_queries, 0) AS excluding_queries,
       coalesce(expansions, 0) AS expansions, last_used_at
FROM concepts FULL JOIN queried USING (concept_id) FULL JOIN browsed USING (concept_id)
WHERE concept_id IS NOT NULL
