WITH days AS (
    SELECT DISTINCT regexp_extract(file_name, '-\d{8}-(.+?)(_\d+)?\.log$', 1) AS server,
           try_strptime(regexp_extract(file_name, '-(\d{8})-.+\.log$', 1), '%Y%m%d')::DATE AS day
    FROM (SELECT file_name FROM files UNION SELECT file_name FROM archived_files)
)
SELECT server, a.day + 1 AS first_missing, min(b.day) - 1 AS last_missing,
       (min(b.day) - a.day - 1)::INTEGER AS days
FROM days a JOIN (FROM days UNION SELECT server, DATE '2024-11-10' FROM days) b USING (server)
WHERE a.day < b.day GROUP BY server, a.day HAVING min(b.day) > a.day + 1
