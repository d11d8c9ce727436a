SELECT session_channel_2, date_trunc('week', date)::DATE + 6 AS week_end,
    count(DISTINCT user_id) AS users
FROM pageviews
WHERE date IS NOT NULL
GROUP BY ALL
