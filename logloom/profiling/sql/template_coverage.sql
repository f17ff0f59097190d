SELECT message_template, event_kind,
       (SELECT min(k.event_kind) FROM message_kinds k
        WHERE t.event_kind IS NULL AND lower(trim(k.message_template, E' \t\r\n'))
                                     = lower(trim(t.message_template, E' \t\r\n'))) AS near_kind,
       entries, unreadable, first_seen, last_seen
FROM (
    SELECT message_template, event_kind, count(entry_id) AS entries,
           count(entry_id) FILTER (doc IS NULL) AS unreadable,
           min(logged_at) AS first_seen, max(logged_at) AS last_seen
    FROM entries FULL JOIN message_kinds USING (message_template) GROUP BY ALL
) t
