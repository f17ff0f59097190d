SELECT logged_at, user_name, session_id, json_uuid(doc, 'Parent') AS concept,
       request_id, action_id, action_name, request_path, source_context
FROM entries WHERE kind = 'concept_children' AND doc IS NOT NULL
