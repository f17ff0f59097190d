WITH tokens AS (
    SELECT *, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, regexp_extract_all(message_template,
                                       '\{\{|\}\}|\{@?\w+(:[^{}]*)?\}|[^{}]+|.') AS parts
          FROM entries)
),
filled AS (
    SELECT *, nullif(regexp_extract(token, '^\{@?(\w+)', 1), '') AS name,
           json_extract(doc, '$.' || name) AS value,
           json_extract(try_cast(renderings_json AS JSON),
                        '$.' || name || '[0].Rendering') AS shown,
           CASE WHEN token IN ('{{', '}}') THEN token[1]
                ELSE coalesce(if(token LIKE '%:%', json_text(shown, ''), NULL),
                              json_text(value, ''), token) END AS text
    FROM tokens
)
SELECT entry_id, logged_at, coalesce(message, message_template) AS message
FROM usage_log
LEFT JOIN (SELECT entry_id, string_agg(text, '' ORDER BY position) AS message
           FROM filled GROUP BY ALL) USING (entry_id)
