SELECT entry_id, logged_at, user_name, session_id,
       json_int(doc, 'Status') AS status, json_int(doc, 'Elapsed') AS elapsed_ms,
       json_flag(doc, 'Cache.Hit') AS cache_hit,
       json_text(renderings, 'Elapsed[0].Rendering') AS elapsed_text,
       request_id, action_id, action_name, request_path, source_context
FROM (SELECT *, try_cast(renderings_json AS JSON) AS renderings FROM entries)
WHERE message_template = 'Request served. Status:{Status} Elapsed:{Elapsed:N0}' AND doc IS NOT NULL
