WITH by_panel AS (
    SELECT entry_id, count(*) AS panel_count,
           count(*) FILTER (NOT json_flag(panel, 'IncludePanel')) AS excluded_panels,
           count(*) FILTER (json_type(panel, '$.DateFilter') = 'OBJECT') AS dated_panels
    FROM panels GROUP BY entry_id
),
by_sub_panel AS (
    SELECT entry_id, count(*) AS sub_panel_count,
           count(json_text(sub_panel, 'JoinSequence.SequenceType')) AS sequence_joins
    FROM sub_panels GROUP BY entry_id
),
by_item AS (
    SELECT entry_id, count(*) AS item_count,
           count(DISTINCT resource_id) FILTER (NOT embeds) AS concept_count,
           count(*) FILTER (embeds) AS embedded_items,
           count(json_text(item, 'NumericFilter.Filter[0]')) AS numeric_filters
    FROM items GROUP BY entry_id
)
SELECT entry_id, request_id, user_name,
       coalesce(COLUMNS('.*_(count|items|panels|joins|filters)$'), 0)::INTEGER AS "\0"
FROM entries
LEFT JOIN by_panel USING (entry_id)
LEFT JOIN by_sub_panel USING (entry_id)
LEFT JOIN by_item USING (entry_id)
WHERE kind = 'count_start' AND doc IS NOT NULL
