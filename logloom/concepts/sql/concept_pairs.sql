WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY concept_id) AS queries
    FROM (SELECT DISTINCT request_id, concept_id FROM uses WHERE request_id IS NOT NULL)
)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS together,
       a.queries AS queries_a, b.queries AS queries_b,
       together * (SELECT count(DISTINCT request_id) FROM members) / (queries_a * queries_b) AS lift
FROM members a JOIN members b USING (request_id)
WHERE a.concept_id < b.concept_id
GROUP BY concept_a, concept_b, queries_a, queries_b HAVING together >= 2
