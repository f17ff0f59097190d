SELECT entry_id, user_name, session_id, logged_at, request_id,
       lag(request_id) OVER in_order AS previous_request_id, patient_count,
       lag(patient_count) OVER in_order AS previous_count,
       patient_count - previous_count AS difference
FROM (SELECT *, json_int(doc, 'Cohort.Count') AS patient_count FROM timed)
WHERE kind = 'count_complete' AND session_id IS NOT NULL AND patient_count IS NOT NULL
WINDOW in_order AS (PARTITION BY session_id ORDER BY logged_at, entry_id)
QUALIFY abs(difference) BETWEEN 1 AND 9
