SELECT logged_at, user_name, session_id, json_text(doc, 'Query') AS universal_id,
       nullif(trim(regexp_extract(universal_id, '(?s)urn:portal:query:(.*):[^:]*$', 1), ' '), '')
           AS query_id,
       json_flag(doc, 'Force') AS force,
       request_id, action_id, action_name, request_path, source_context
FROM entries WHERE kind = 'query_delete' AND doc IS NOT NULL
