WITH logins AS (
    SELECT lower(user_name) AS who, date_trunc('week', logged_at)::DATE AS week,
           min(week) OVER (PARTITION BY who) AS first_week
    FROM timed WHERE kind = 'login' AND user_name IS NOT NULL
)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS week_offset, starting_users,
       count(DISTINCT who) AS active_users, active_users / starting_users AS retention
FROM logins
JOIN (SELECT first_week, count(DISTINCT who) AS starting_users FROM logins GROUP BY ALL)
    USING (first_week)
GROUP BY first_week, week_offset, starting_users
