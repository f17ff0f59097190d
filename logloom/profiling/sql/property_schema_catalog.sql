SELECT message_template,
       replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
       if(node.type IN ('UBIGINT', 'BIGINT', 'DOUBLE'), 'number',
          replace(lower(node.type), 'varchar', 'string')) AS json_type,
       count(DISTINCT entry_id) AS entries,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM entries, json_tree(doc) node
WHERE node.fullkey <> '$' GROUP BY ALL
