SELECT logged_at, user_name, session_id,
       json_text(a, 'SessionType') AS session_type, json_flag(a, 'IsIdentified') AS is_identified,
       nullif(json_time(a, 'Documentation.ExpirationDate'), TIMESTAMP '0001-01-01')
           AS doc_expiration_date,
       json_text(a, 'Documentation.Institution') AS doc_institution,
       json_text(a, 'Documentation.Title') AS doc_title,
       request_id, action_id, action_name, request_path, source_context
FROM (SELECT *, unnest(json_list(doc, 'Attestation')) AS a FROM entries WHERE kind = 'login')
