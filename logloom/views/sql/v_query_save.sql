SELECT s.logged_at, s.user_name, s.session_id, json_uuid(p.doc, 'Query') AS query_id,
       json_text(p.doc, 'Payload.UniversalId.Value') AS universal_id,
       json_text(p.doc, 'Payload.Name') AS name, json_text(p.doc, 'Payload.Category') AS category,
       json_int(p.doc, 'Payload.Ver') AS version,
       json_text(f.doc, 'Error') IS NULL AS success, json_text(f.doc, 'Error') AS error,
       s.request_id, s.action_id, s.action_name, s.request_path, s.source_context
FROM (FROM entries WHERE kind = 'save_start') s
JOIN (FROM entries WHERE kind = 'save_payload' AND doc IS NOT NULL) p USING (request_id)
LEFT JOIN (FROM entries WHERE kind = 'save_failed') f USING (request_id)
