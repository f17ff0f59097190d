SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id), count(*) AS copies
FROM usage_log GROUP BY ALL
