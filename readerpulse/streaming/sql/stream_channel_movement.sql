WITH days AS (
    SELECT date, session_channel_2, count(DISTINCT user_id) AS active_users
    FROM pageviews
    WHERE date IS NOT NULL AND user_id IS NOT NULL AND session_channel_2 IS NOT NULL
    GROUP BY ALL
),
banded AS (
    SELECT d.*, quantile_cont(past.active_users::DOUBLE, [0.25, 0.75]) AS q
    FROM days d
    JOIN days past ON past.session_channel_2 = d.session_channel_2
        AND isodow(past.date) = isodow(d.date) AND d.date - past.date BETWEEN 0 AND 84
    GROUP BY ALL
)
SELECT * EXCLUDE (q), q[1] AS past_90_floor, q[2] AS past_90_ceiling,
    CASE
        WHEN active_users >= q[2] + 1.5 * (q[2] - q[1]) THEN 'Outlier +'
        WHEN active_users <= q[1] - 1.5 * (q[2] - q[1]) THEN 'Outlier -'
        WHEN active_users BETWEEN q[1] AND q[2] THEN 'Normal'
        ELSE if(active_users > q[2], 'Above Ceiling', 'Below Floor')
    END AS movement
FROM banded
