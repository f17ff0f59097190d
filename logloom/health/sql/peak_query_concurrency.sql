WITH parts AS (
    SELECT hour, greatest(ms, hour) AS began, least(ms + duration_ms, hour + 3600000) AS ended
    FROM (SELECT *, unnest(range(ms - ms % 3600000, ms + duration_ms, 3600000)) AS hour
          FROM timed_runs WHERE duration_ms > 0)
)
SELECT epoch_ms(hour) AS hour_start, count(*) AS runs,
       max((SELECT count(*) FROM parts o
            WHERE o.hour = p.hour AND o.began <= p.began AND p.began < o.ended)) AS peak,
       sum(ended - began)::BIGINT AS busy_ms
FROM parts p GROUP BY hour
