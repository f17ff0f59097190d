SELECT logged_at,
       trim(left(error, nullif(strpos(error, 'is not a Portal user'), 0) - 1), ' ') AS user_name,
       session_id, request_id, action_id, action_name, request_path, source_context
FROM (SELECT *, json_text(doc, 'Error') AS error FROM entries WHERE kind = 'unauthorized')
