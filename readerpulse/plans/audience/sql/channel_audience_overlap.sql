WITH seen AS (
    SELECT DISTINCT date_trunc('week', date)::DATE + 6 AS week_end, session_channel_2 AS channel,
        user_id
    FROM pageviews
    WHERE user_id IS NOT NULL AND date IS NOT NULL AND session_channel_2 IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY week_end, channel) AS users FROM seen)
SELECT week_end, a.channel AS channel_a, b.channel AS channel_b, a.users AS users_a,
    b.users AS users_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM sized a
JOIN sized b USING (week_end, user_id)
WHERE a.channel < b.channel
GROUP BY week_end, a.channel, b.channel, a.users, b.users
