WITH log AS (
    SELECT *, if(json_type(try_cast(properties_json AS JSON)) = 'OBJECT', properties_json, NULL) AS doc
    FROM (SELECT 'usage_log' AS origin, * FROM usage_log
          UNION ALL SELECT 'analyst_log', * FROM analyst_log)
    JOIN message_kinds USING (message_template) WHERE logged_at IS NOT NULL
),
embeddings AS (
    SELECT DISTINCT origin, entry_id, json_uuid(item, 'Resource.Id') AS query_id,
           logged_at, user_name, session_id, request_id
    FROM (SELECT *, unnest(json_list(sub_panel, 'PanelItems')) AS item
          FROM (SELECT *, unnest(json_list(panel, 'SubPanels')) AS sub_panel
                FROM (SELECT * EXCLUDE (doc, properties_json),
                             unnest(json_list(doc, 'DTO.Panels')) AS panel
                      FROM log WHERE event_kind = 'count_start')))
    WHERE json_text(item, 'Resource.UniversalId') ^@ 'urn:portal:query:'
),
removals AS (
    SELECT entry_id AS removal_id, logged_at AS deleted_at, user_name AS deleted_by,
           json_flag(doc, 'Force') AS force, lower(urn[18:53]) AS query_id
    FROM (SELECT *, json_text(doc, 'Query') AS urn FROM log WHERE event_kind = 'query_delete')
    WHERE urn ^@ 'urn:portal:query:' AND urn[54] = ':'
),
revivals AS (
    SELECT json_uuid(doc, 'Query') AS saved_id, logged_at AS saved_at
    FROM log ANTI JOIN (FROM log WHERE event_kind = 'save_failed') USING (request_id)
    WHERE event_kind = 'save_payload'
)
SELECT * EXCLUDE (removal_id)
FROM (FROM embeddings JOIN removals USING (query_id) WHERE deleted_at < logged_at
      QUALIFY row_number() OVER (PARTITION BY origin, entry_id, query_id
                                 ORDER BY deleted_at DESC, removal_id DESC) = 1)
ANTI JOIN revivals ON saved_id = query_id AND saved_at > deleted_at AND saved_at <= logged_at
