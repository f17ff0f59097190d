WITH pairs AS (
    SELECT unnest(['action_id', 'action_name', 'connection_id', 'request_id', 'request_path',
                   'session_id', 'source_context', 'user_name']) AS column_name,
           unnest([action_id, action_name, connection_id, request_id, request_path,
                   session_id, source_context, user_name]) AS stored_value,
           unnest(json_extract(doc, ['ActionId', 'ActionName', 'ConnectionId', 'RequestId',
                                     'RequestPath', 'SessionId', 'SourceContext', 'User'])) AS value
    FROM entries WHERE doc IS NOT NULL
)
SELECT column_name, count(*) AS entries, count(stored_value) AS filled,
       count(*) FILTER (stored_value IS DISTINCT FROM logged_value) AS mismatches
FROM (
    SELECT *, if(regexp_full_match(json_text(value, ''), '[\s\v\x{85}\pZ]*'), NULL,
                 json_text(value, '')) AS logged_value
    FROM pairs
)
GROUP BY column_name
