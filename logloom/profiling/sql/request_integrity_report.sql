SELECT *, list_filter([
           if(starts = 0, 'no_start', NULL),
           if(details = 0, 'no_detail', NULL),
           if(family <> 'save' AND completions + failures = 0, 'no_end', NULL),
           if(completions > 0 AND failures > 0, 'both_ends', NULL),
           if(greatest(starts, details, completions, failures) > 1, 'repeated', NULL)
       ], lambda problem: problem IS NOT NULL) AS problems
FROM (
    SELECT family, request_id,
           count(*) FILTER (role = 'start') AS starts, count(*) FILTER (role = 'detail') AS details,
           count(*) FILTER (role = 'completion') AS completions,
           count(*) FILTER (role = 'failure') AS failures
    FROM roles GROUP BY ALL HAVING bool_or(role <> 'failure')
)
WHERE problems <> []
