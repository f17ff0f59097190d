SELECT logged_at, user_name, session_id,
       request_id, action_id, action_name, request_path, source_context
FROM entries WHERE kind = 'redcap_export'
