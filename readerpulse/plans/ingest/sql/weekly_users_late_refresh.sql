WITH views AS (
    SELECT *, date_trunc('week', date)::DATE + 6 AS week_end,
        loaded_at >= TIMESTAMP '2022-12-01' AS late
    FROM pageviews
    WHERE date IS NOT NULL
)
SELECT week_end, session_channel_2, count(DISTINCT user_id) AS active_users,
    if(bool_and(late), NULL, count(DISTINCT user_id) FILTER (NOT late)) AS first_published,
    bool_or(bool_or(late)) OVER (PARTITION BY week_end) AS refreshed
FROM views
GROUP BY week_end, session_channel_2
