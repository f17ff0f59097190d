SELECT entry_id, user_name,
       row_number() OVER (PARTITION BY user_name ORDER BY logged_at, entry_id) AS step_no,
       logged_at, session_id, request_id, kind AS event_kind,
       CASE kind WHEN 'hints_search' THEN json_text(doc, 'Terms')
                 WHEN 'concept_children' THEN json_text(doc, 'Parent')
                 WHEN 'count_start' THEN json_text(doc, 'QueryId')
                 WHEN 'dataset_start' THEN json_text(doc, 'DatasetRef')
                 WHEN 'demographics_start' THEN json_text(doc, 'QueryRef')
                 WHEN 'save_start' THEN json_text(doc, 'Id')
                 WHEN 'query_delete' THEN json_text(doc, 'Query')
                 WHEN 'redcap_export' THEN json_text(doc, 'Project') END AS subject,
       EXISTS (FROM roles f WHERE f.role = 'failure' AND f.request_id = a.request_id) AS failed
FROM actions a WHERE user_name IS NOT NULL AND logged_at IS NOT NULL
