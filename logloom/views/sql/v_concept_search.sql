SELECT logged_at, user_name, session_id, json_text(doc, 'Terms') AS search_term,
       (SELECT coalesce(sum(json_size(h.doc, 'Hints')), 0)::BIGINT FROM entries h
        WHERE h.kind = 'hints_found' AND h.request_id = s.request_id) AS hints_found,
       request_id, action_id, action_name, request_path, source_context
FROM entries s WHERE kind = 'hints_search' AND doc IS NOT NULL
