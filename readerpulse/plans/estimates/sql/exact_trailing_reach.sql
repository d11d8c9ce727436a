WITH visits AS (
    SELECT DISTINCT user_id, date AS visited_on, user_type
    FROM reader_activity, unnest(['All User Types', reader_type]) types (user_type)
    WHERE user_id IS NOT NULL AND date IS NOT NULL AND user_type IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(visited_on), max(visited_on), INTERVAL 1 DAY))::DATE AS date
    FROM visits
)
SELECT date, user_type, count(DISTINCT user_id) AS readers_91d
FROM days
JOIN visits ON visited_on BETWEEN date - 90 AND date
GROUP BY ALL
