SELECT regexp_replace(json_text(doc, 'Sql'), '''([^'']|'''')*''', '?', 'g')
           .regexp_replace('\b[0-9]+(\.[0-9]+)?', '?', 'g')
           .regexp_replace('[ \t\r\n]+', ' ', 'g')
           .trim(' ') AS sql_shape,
       count(*) AS runs, sum(duration_ms)::BIGINT AS total_ms, max(duration_ms) AS max_ms
FROM timed_runs WHERE family = 'count' AND sql_shape IS NOT NULL GROUP BY ALL
