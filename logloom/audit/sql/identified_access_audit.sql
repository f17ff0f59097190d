WITH logins AS (
    SELECT *, attestations[1] AS first
    FROM (SELECT *, json_list(doc, 'Attestation') AS attestations FROM timed WHERE kind = 'login')
    WHERE len(attestations) > 0
)
SELECT a.entry_id, a.kind AS event_kind, a.user_name, a.session_id, a.logged_at,
       l.logged_at AS login_at,
       nullif(json_time(l.first, 'Documentation.ExpirationDate'), TIMESTAMP '0001-01-01')
           AS doc_expiration_date,
       CASE WHEN login_at IS NULL THEN 'no_login'
            WHEN json_flag(l.first, 'IsIdentified') IS NOT TRUE THEN 'not_identified'
            WHEN doc_expiration_date IS NULL THEN 'undocumented'
            WHEN doc_expiration_date::DATE < a.logged_at::DATE THEN 'expired'
            ELSE 'documented' END AS finding
FROM timed a LEFT JOIN logins l ON l.session_id = a.session_id AND l.logged_at <= a.logged_at
WHERE a.kind IN ('dataset_start', 'demographics_start', 'redcap_export')
QUALIFY row_number() OVER (PARTITION BY a.entry_id ORDER BY l.logged_at DESC, l.entry_id DESC) = 1
