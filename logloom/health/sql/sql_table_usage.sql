WITH statements AS (
    SELECT *, 'count' AS family, json_text(doc, 'Sql') AS statement
    FROM entries WHERE kind = 'count_sql'
    UNION ALL BY NAME
    SELECT *, split_part(kind, '_', 1) AS family, json_text(context, 'CompiledQuery') AS statement
    FROM (SELECT *, unnest(json_list(doc, 'Context')) AS context
          FROM entries WHERE kind IN ('dataset_compiled', 'demographics_compiled'))
)
SELECT lower(named) AS table_name, family, count(DISTINCT request_id) AS requests,
       count(DISTINCT user_name) AS users, max(logged_at) AS last_used_at
FROM (
    SELECT *, unnest(regexp_extract_all(regexp_replace(statement, '''([^'']|'''')*''', '?', 'g'),
                                        '(?i)\b(from|join)[ \t\r\n]+(\w+(\.\w+)+)', 2)) AS named
    FROM statements
)
GROUP BY ALL
