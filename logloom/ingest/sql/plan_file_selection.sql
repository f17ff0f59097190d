SELECT *, folder = 'remote' AND decision = 'load'
          AND file_name = max(file_name) OVER (PARTITION BY folder, decision) AS is_latest
FROM (
    SELECT folder, file_name,
           CASE WHEN file_name IN (SELECT file_name FROM archived_files) THEN 'archived'
                WHEN folder = 'remote' AND file_name IN (SELECT file_name FROM source_files)
                    THEN 'in_source'
                WHEN file_name NOT LIKE '%.log' THEN 'not_log'
                WHEN file_name LIKE '%20241110%' THEN 'current_day'
                ELSE 'load' END AS decision
    FROM (SELECT 'source' AS folder, file_name FROM source_files
          UNION ALL SELECT 'remote', file_name FROM remote_files)
)
