SELECT entry_id, message_template,
       row_number() OVER (PARTITION BY message_template
                          ORDER BY logged_at DESC NULLS LAST, entry_id)::INTEGER AS place,
       logged_at, log_level, properties_json
FROM usage_log QUALIFY place <= 10
