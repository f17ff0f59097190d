SELECT entry_id, property_name, message_template,
       if(json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), 'number',
          replace(lower(json_type(value)), 'varchar', 'string')) AS json_type,
       json_text(value, '') AS text_value, json_size(value, '') AS element_count
FROM (
    SELECT *, json_extract(doc, '$."' || property_name || '"') AS value
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS property_name FROM entries)
)
WHERE property_name NOT IN ('ActionId', 'ActionName', 'ConnectionId', 'RequestId', 'RequestPath',
                            'SessionId', 'SourceContext', 'User')
