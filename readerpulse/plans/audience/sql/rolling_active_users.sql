WITH visits AS (
    SELECT DISTINCT user_id, date
    FROM reader_activity
    WHERE user_id IS NOT NULL AND date IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day AS date, count(DISTINCT user_id) FILTER (visits.date = day) AS daily_users,
    count(DISTINCT user_id) FILTER (visits.date > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d, daily_users / nullif(users_28d, 0) AS stickiness
FROM days
LEFT JOIN visits ON visits.date BETWEEN day - 27 AND day
GROUP BY day
