WITH checks(kind, json_path, expected_type) AS (
    VALUES ('dataset_complete', 'Patients', 'int'), ('dataset_complete', 'Records', 'int'),
           ('demographics_complete', 'Exported', 'int'), ('demographics_complete', 'Total', 'int'),
           ('save_payload', 'Payload.Ver', 'int'), ('save_payload', 'Query', 'uuid'),
           ('concept_children', 'Parent', 'uuid'), ('count_start', 'QueryId', 'uuid'),
           ('query_delete', 'Force', 'flag')
)
SELECT entry_id, json_path, kind AS event_kind, expected_type, json_text(value, '') AS raw_text
FROM (SELECT *, json_extract(doc, '$.' || json_path) AS value FROM entries JOIN checks USING (kind))
WHERE raw_text IS NOT NULL AND NOT (json_path = 'QueryId' AND raw_text = '')
  AND CASE expected_type WHEN 'int' THEN json_int(value, '') IS NULL
                         WHEN 'uuid' THEN json_uuid(value, '') IS NULL
                         ELSE json_flag(value, '') IS NULL END
