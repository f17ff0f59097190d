WITH searches AS (
    SELECT *, trim(regexp_replace(lower(json_text(doc, 'Terms')), '[ \t\r\n]+', ' ', 'g'), ' ') term
    FROM entries WHERE kind = 'hints_search' AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at NULLS LAST, entry_id) = 1
)
SELECT term, count(*) AS searches, count(DISTINCT user_name) AS users,
       count(*) FILTER (NOT EXISTS (
           FROM entries h WHERE h.kind = 'hints_found' AND h.request_id = s.request_id
                            AND json_size(h.doc, 'Hints') > 0)) AS empty_searches,
       count(*) FILTER (EXISTS (
           FROM entries c WHERE c.kind = 'count_start' AND c.session_id = s.session_id
                            AND c.logged_at > s.logged_at
                            AND c.logged_at <= s.logged_at + INTERVAL 5 MINUTE)) followed_searches
FROM searches s WHERE term <> '' GROUP BY term
