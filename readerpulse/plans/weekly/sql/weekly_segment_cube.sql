WITH views AS (
    SELECT date_trunc('week', t.date)::DATE + 6 AS week_end, t.user_id, t.user_type_2,
        p.session_channel_2 AS channel
    FROM user_types t
    LEFT JOIN pageviews p ON p.pageview_id = t.pageview_id
    WHERE t.date IS NOT NULL AND t.user_id IS NOT NULL
),
counts AS (
    SELECT week_end, grouping(user_type_2) = 1 AS all_types, grouping(channel) = 1 AS all_channels,
        user_type_2, channel, count(DISTINCT user_id) AS users
    FROM views
    GROUP BY week_end, CUBE (user_type_2, channel)
),
series AS (
    SELECT *, dense_rank() OVER (ORDER BY all_types, all_channels, user_type_2, channel) AS id
    FROM counts
)
SELECT s.week_end, s.all_types, s.all_channels,
    if(s.all_types, 'All User Types', s.user_type_2) AS user_type,
    if(s.all_channels, 'All Channels', s.channel) AS session_channel_2,
    s.users AS active_users, w.users AS prior_week_users, y.users AS prior_year_users
FROM series s
LEFT JOIN series w ON w.id = s.id AND w.week_end = s.week_end - 7
LEFT JOIN series y ON y.id = s.id AND y.week_end = s.week_end - 364
