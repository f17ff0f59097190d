WITH RECURSIVE subtrees(root, member) AS (
    SELECT concept_id, concept_id FROM concepts
    UNION SELECT root, concept_id FROM subtrees JOIN concepts ON parent_id = member
)
SELECT root AS concept_id,
       (SELECT count(*) - 1 FROM subtrees above WHERE above.member = s.root)::INTEGER AS ancestors,
       count(DISTINCT member) AS subtree_concepts,
       count(DISTINCT request_id) FILTER (member = root) AS direct_queries,
       count(DISTINCT request_id) AS subtree_queries, count(DISTINCT user_name) AS subtree_users
FROM subtrees s LEFT JOIN (FROM uses WHERE request_id IS NOT NULL) u ON u.concept_id = member
GROUP BY root
