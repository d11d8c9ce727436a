-- The channels and weeks to be forecast, with the users that they then had.
WITH views AS (SELECT * FROM pageviews WHERE user_id IS NOT NULL AND session_channel_2 IS NOT NULL),
wanted AS (
    SELECT DISTINCT session_channel_2, DATE '2022-01-02' + 7 * n::INTEGER AS week_end
    FROM views, range(52) weeks (n)
    WHERE date < DATE '2021-12-27'
)
SELECT w.session_channel_2, w.week_end, count(DISTINCT user_id) AS active_users
FROM wanted w
LEFT JOIN views v ON v.session_channel_2 = w.session_channel_2
    AND date_trunc('week', v.date)::DATE + 6 = w.week_end
GROUP BY ALL
