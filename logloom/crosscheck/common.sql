WITH
-- Every entry with its kind, and its properties as doc if they are readable.
entries AS (
    SELECT usage_log.*, event_kind AS kind, epoch_ms(date_trunc('ms', logged_at)) AS ms,
           if(json_type(try_cast(properties_json AS JSON)) = 'OBJECT', properties_json, NULL) AS doc
    FROM usage_log LEFT JOIN message_kinds USING (message_template)
),
timed AS (FROM entries WHERE logged_at IS NOT NULL),
actions AS (
    FROM entries
    WHERE kind IN ('login', 'hints_search', 'concept_children', 'count_start', 'dataset_start',
                   'demographics_start', 'save_start', 'query_delete', 'redcap_export')
),
families(family, start_kind, detail_kind, completion_kind, failure_kind) AS (
    VALUES ('count', 'count_start', 'count_sql', 'count_complete', 'count_failed'),
           ('dataset', 'dataset_start', 'dataset_compiled', 'dataset_complete', 'dataset_failed'),
           ('demographics', 'demographics_start', 'demographics_compiled',
            'demographics_complete', 'dataset_failed'),
           ('save', 'save_start', 'save_payload', NULL, 'save_failed')
),
-- The entries of requests, with their role and their place among the entries of that role.
roles AS (
    SELECT entries.*, family,
           CASE kind WHEN start_kind THEN 'start' WHEN detail_kind THEN 'detail'
                     WHEN completion_kind THEN 'completion' ELSE 'failure' END AS role,
           row_number() OVER (PARTITION BY family, request_id, kind
                              ORDER BY logged_at NULLS LAST, entry_id) AS nth
    FROM entries JOIN families ON kind IN (start_kind, detail_kind, completion_kind, failure_kind)
    WHERE request_id IS NOT NULL
),
timed_runs AS (
    SELECT family, request_id, d.logged_at, d.ms, d.user_name, d.doc,
           min(e.ms) - d.ms AS duration_ms, bool_or(e.role = 'failure') AS failed
    FROM roles d JOIN roles e USING (family, request_id)
    WHERE family <> 'save' AND d.role = 'detail' AND d.nth = 1
      AND e.role IN ('completion', 'failure') AND e.logged_at IS NOT NULL
    GROUP BY family, request_id, d.logged_at, d.ms, d.user_name, d.doc
    HAVING duration_ms >= 0
),
panels AS (
    SELECT * EXCLUDE (properties_json, doc), json_uuid(doc, 'QueryId') AS query_id,
           unnest(json_list(doc, 'DTO.Panels')) AS panel
    FROM entries WHERE kind = 'count_start'
),
sub_panels AS (SELECT *, unnest(json_list(panel, 'SubPanels')) AS sub_panel FROM panels),
items AS (
    SELECT *, json_uuid(item, 'Resource.Id') AS resource_id,
           coalesce(json_text(item, 'Resource.UniversalId') ^@ 'urn:portal:query:', false) AS embeds
    FROM (SELECT *, unnest(json_list(sub_panel, 'PanelItems')) AS item FROM sub_panels)
),
uses AS (
    SELECT *, resource_id AS concept_id FROM items WHERE resource_id IS NOT NULL AND NOT embeds
),
refusals AS (
    SELECT DISTINCT logged_at,
           lower(trim(split_part(error, 'is not a Portal user', 1), ' ')) AS refused_user
    FROM (SELECT *, json_text(doc, 'Error') AS error FROM timed WHERE kind = 'unauthorized')
    WHERE contains(error, 'is not a Portal user') AND refused_user <> ''
),
saves AS (
    SELECT *, json_uuid(doc, 'Query') AS query_id, json_int(doc, 'Payload.Ver') AS version,
           json_text(doc, 'Payload.Name') AS name, json_text(doc, 'Payload.Category') AS category
    FROM timed ANTI JOIN (FROM timed WHERE kind = 'save_failed') USING (request_id)
    WHERE kind = 'save_payload' AND query_id IS NOT NULL
),
deletes AS (
    SELECT logged_at, lower(urn[18:53]) AS query_id
    FROM (SELECT *, json_text(doc, 'Query') AS urn FROM timed WHERE kind = 'query_delete')
    WHERE urn ^@ 'urn:portal:query:' AND urn[54] = ':'
),
files AS (
    SELECT 'source' AS origin, * FROM source_files
    UNION ALL SELECT 'remote', * FROM remote_files ANTI JOIN source_files USING (file_name)
),
file_records AS (
    SELECT origin, file_name, generate_subscripts(pieces, 1) AS record_no,
           unnest(pieces) AS record_text
    FROM (
        SELECT origin, file_name,
               regexp_replace(
                   regexp_replace(file_text, '^\x{FEFF}', ''),
                   '(\n|\}[ \t\r\n]*)(\{[ \t\r\n]*"Timestamp"[ \t\r\n]*:)',
                   '\1' || chr(1) || '\2', 'g') AS marked,
               [trim(piece, E' \t\r\n') FOR piece IN string_split(marked, chr(1))
                IF trim(piece, E' \t\r\n') <> ''] AS pieces
        FROM files
    )
),
-- The records of files and of shipped lines, with the reason if they are not valid.
records AS (
    SELECT *, try_cast(record_text AS JSON) AS doc,
           json_text(doc, 'Timestamp') AS timestamp_text, json_time(doc, 'Timestamp') AS clock,
           CASE WHEN clock IS NULL THEN NULL WHEN timestamp_text LIKE '%Z' THEN 0
                WHEN timestamp_text[-6] IN ('+', '-') THEN (timestamp_text[-6] || '1')::INTEGER
                    * (timestamp_text[-5:-4]::INTEGER * 60 + timestamp_text[-2:]::INTEGER)
           END AS offset_minutes,
           clock - to_minutes(coalesce(offset_minutes, 0)) AS logged_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_type(doc, '$.Properties'), 'NULL') = 'NULL' THEN 'no_properties'
                WHEN json_type(doc, '$.Properties') <> 'OBJECT' THEN 'properties_not_object'
                WHEN clock IS NULL THEN 'bad_timestamp' END AS reason
    FROM (
        FROM file_records
        UNION ALL BY NAME
        SELECT DISTINCT 'feed' AS origin, * RENAME (line_text AS record_text)
        FROM log_lines
    )
),
valid_records AS (
    SELECT origin, line_id, line_no, file_name, record_no, logged_at,
           properties_json, renderings_json,
           if(regexp_full_match(COLUMNS('^raw_(.*)'), '[\s\v\x{85}\pZ]*'), NULL,
              COLUMNS('^raw_(.*)')) AS "\1"
    FROM (
        SELECT *, (doc -> 'Properties')::VARCHAR AS properties_json,
               nullif((doc -> 'Renderings')::VARCHAR, 'null') AS renderings_json,
               json_text(doc, 'Level') AS raw_log_level,
               json_text(doc, 'MessageTemplate') AS raw_message_template,
               json_text(doc, 'Properties.ActionId') AS raw_action_id,
               json_text(doc, 'Properties.ActionName') AS raw_action_name,
               json_text(doc, 'Properties.ConnectionId') AS raw_connection_id,
               json_text(doc, 'Properties.RequestId') AS raw_request_id,
               json_text(doc, 'Properties.RequestPath') AS raw_request_path,
               json_text(doc, 'Properties.SessionId') AS raw_session_id,
               json_text(doc, 'Properties.SourceContext') AS raw_source_context,
               json_text(doc, 'Properties.User') AS raw_user_name
        FROM records WHERE reason IS NULL
    )
),
kept_records AS (
    FROM valid_records
    WHERE coalesce(message_template, '') NOT IN (
        'Refreshed TokenBlacklistCache', 'Refreshed InvalidatedTokenCache', 'Refreshed ServerState')
),
due_files AS (
    SELECT origin, file_name FROM files ANTI JOIN archived_files USING (file_name)
    WHERE file_name LIKE '%.log' AND file_name NOT LIKE '%20241110%'
)
