SELECT s.logged_at, s.user_name, s.session_id,
       json_text(q.doc, 'Sql') AS sql_statement,
       json_text(c.doc, 'Cohort.Count') AS patient_count,
       json_text(f.doc, 'Error') IS NULL AS success,
       s.logged_at AS query_start_time, coalesce(f.logged_at, c.logged_at) AS query_end_time,
       round((coalesce(f.ms, c.ms) - q.ms) * 0.01, 1)::DECIMAL(18, 1)
           AS query_execution_time_in_seconds,
       json_text(f.doc, 'Error') AS error,
       s.request_id, s.action_id, s.action_name, s.request_path, s.source_context
FROM (FROM entries WHERE kind = 'count_start' AND doc IS NOT NULL) s
JOIN (FROM entries WHERE kind = 'count_sql' AND doc IS NOT NULL) q USING (request_id)
LEFT JOIN (FROM entries WHERE kind = 'count_complete') c USING (request_id)
LEFT JOIN (FROM entries WHERE kind = 'count_failed' AND doc IS NOT NULL) f USING (request_id)
