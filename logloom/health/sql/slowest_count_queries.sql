SELECT date_trunc('week', logged_at)::DATE AS week_start,
       row_number() OVER (PARTITION BY week_start
                          ORDER BY duration_ms DESC, request_id)::INTEGER AS place,
       request_id, user_name, duration_ms, failed, json_text(doc, 'Sql') AS sql_statement
FROM timed_runs WHERE family = 'count' QUALIFY place <= 10
