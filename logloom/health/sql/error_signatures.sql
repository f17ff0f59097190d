SELECT kind AS event_kind, coalesce(nullif(masked, ''), '<none>') AS signature,
       count(*) AS entries, count(DISTINCT request_id) AS requests,
       count(DISTINCT user_name) AS users, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (
    SELECT *, regexp_replace(json_text(doc, 'Error'), '(?s)[\r\n].*', '')
        .regexp_replace('(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', '<id>', 'g')
        .regexp_replace('''[^'']*''', '<text>', 'g')
        .regexp_replace('[0-9]+', '<n>', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .trim(' ') AS masked
    FROM entries WHERE kind IN ('count_failed', 'dataset_failed', 'save_failed')
)
GROUP BY ALL
