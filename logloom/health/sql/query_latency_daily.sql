SELECT family, log_date, runs, failed_runs, failed_runs / runs AS failure_rate,
       sorted[(runs * 50 + 99) // 100] AS p50_ms, sorted[(runs * 95 + 99) // 100] AS p95_ms,
       sorted[(runs * 99 + 99) // 100] AS p99_ms, sorted[runs] AS max_ms
FROM (
    SELECT family, logged_at::DATE AS log_date, count(*) AS runs,
           count(*) FILTER (failed) AS failed_runs, list_sort(list(duration_ms)) AS sorted
    FROM timed_runs GROUP BY family, log_date
)
