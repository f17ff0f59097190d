WITH routed AS (
    SELECT *, array_to_string(
        [if(regexp_full_match(part, '[0-9]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
            '{id}', part)
         FOR part IN string_split(rtrim(lower(split_part(request_path, '?', 1)), '/'), '/')],
        '/') AS route
    FROM timed WHERE request_path IS NOT NULL AND request_id IS NOT NULL
)
SELECT route, count(*) AS calls,
       (SELECT count(DISTINCT user_name) FROM routed r WHERE r.route = c.route) AS users,
       count(*) FILTER (failed) AS error_calls,
       list_sort(list(span))[(count(*) + 1) // 2] AS median_span_ms
FROM (
    SELECT route, max(ms) - min(ms) AS span,
           bool_or(lower(log_level) IN ('error', 'fatal')) AS failed
    FROM routed GROUP BY route, request_id
) c
GROUP BY route
