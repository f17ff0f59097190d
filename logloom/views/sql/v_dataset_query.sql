WITH contexts AS (
    SELECT *, json_time(context, 'Parameters[1].Value') AS p1,
           json_time(context, 'Parameters[2].Value') AS p2
    FROM (SELECT *, unnest(json_list(doc, 'Context')) AS context
          FROM entries WHERE kind = 'dataset_compiled')
)
SELECT s.logged_at, s.user_name, s.session_id,
       json_uuid(context, 'DatasetId') AS dataset_id,
       json_text(context, 'DatasetQuery.UniversalId') AS universal_id,
       json_text(context, 'Shape') AS shape,
       json_text(context, 'DatasetQuery.Name') AS name,
       json_text(context, 'DatasetQuery.Category') AS category,
       json_text(context, 'CompiledQuery') AS sql_statement,
       if(p2 IS NULL, NULL, p1) AS start_date_param, coalesce(p2, p1) AS end_date_param,
       json_int(c.doc, 'Patients') AS patient_count, json_int(c.doc, 'Records') AS record_count,
       json_text(f.doc, 'Error') IS NULL AS success,
       s.logged_at AS query_start_time, coalesce(f.logged_at, c.logged_at) AS query_end_time,
       round((coalesce(f.ms, c.ms) - q.ms) * 0.01, 1)::DECIMAL(18, 1)
           AS query_execution_time_in_seconds,
       json_text(f.doc, 'Error') AS error,
       s.request_id, s.action_id, s.action_name, s.request_path, s.source_context
FROM (FROM entries WHERE kind = 'dataset_start') s
JOIN contexts q USING (request_id)
LEFT JOIN (FROM entries WHERE kind = 'dataset_complete' AND doc IS NOT NULL) c USING (request_id)
LEFT JOIN (FROM entries WHERE kind = 'dataset_failed' AND doc IS NOT NULL) f USING (request_id)
