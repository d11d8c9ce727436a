WITH touches AS (
    SELECT DISTINCT user_id, date, session_index, session_channel_2
    FROM pageviews
    JOIN ${conversions} USING (user_id)
    WHERE converted_on - date BETWEEN 1 AND 91
        AND session_index IS NOT NULL AND session_channel_2 IS NOT NULL
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS touches,
        row_number() OVER (PARTITION BY user_id ORDER BY date, session_index, session_channel_2)
            AS n
    FROM touches
)
SELECT session_channel_2, count(*) FILTER (n = 1) AS first_touch,
    count(*) FILTER (n = touches) AS last_touch, count(DISTINCT user_id) AS touched_users,
    sum(1 / touches) AS linear_credit
FROM numbered
GROUP BY session_channel_2
