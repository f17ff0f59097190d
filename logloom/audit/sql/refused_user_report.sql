SELECT *, (SELECT min(logged_at) FROM timed
           WHERE kind = 'login' AND lower(user_name) = refused_user
             AND logged_at > first_refused_at) AS admitted_at
FROM (
    SELECT refused_user, count(*) AS attempts, count(DISTINCT logged_at::DATE) AS refusal_days,
           min(logged_at) AS first_refused_at, max(logged_at) AS last_refused_at
    FROM refusals GROUP BY ALL
)
