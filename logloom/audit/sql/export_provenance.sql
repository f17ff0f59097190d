WITH exports AS (
    SELECT x.entry_id, x.user_name, x.session_id, x.logged_at,
           json_text(x.doc, 'Project') AS project, c.request_id AS cohort_request_id,
           json_int(c.doc, 'Cohort.Count') AS cohort_size, c.logged_at AS counted_at
    FROM (FROM timed WHERE kind = 'redcap_export') x
    LEFT JOIN (FROM timed WHERE kind = 'count_complete') c
        ON c.session_id = x.session_id AND c.logged_at <= x.logged_at
    QUALIFY row_number() OVER (PARTITION BY x.entry_id
                               ORDER BY c.logged_at DESC, c.entry_id DESC) = 1
)
SELECT * EXCLUDE (counted_at),
       (SELECT coalesce(list_sort(list_distinct(list(json_uuid(d.doc, 'DatasetRef')))), [])
        FROM timed d
        WHERE d.kind = 'dataset_start' AND d.session_id = x.session_id
          AND d.logged_at BETWEEN x.counted_at AND x.logged_at) AS dataset_refs
FROM exports x
