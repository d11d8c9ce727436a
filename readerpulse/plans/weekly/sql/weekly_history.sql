-- Weekly users per segment beside their trailing history, for each run_date of a table `views`.
WITH labelled AS (
    SELECT run_date, week_end, user_id, types.label AS user_type,
        channels.label AS session_channel_2
    FROM views,
        unnest([views.user_type, 'All User Types']) types (label),
        unnest([views.session_channel_2, 'All Channels']) channels (label)
    WHERE types.label IS NOT NULL AND channels.label IS NOT NULL
),
weeks AS (
    SELECT run_date, week_end, user_type, session_channel_2, count(DISTINCT user_id) AS users,
        row_number() OVER (
            PARTITION BY run_date, user_type, session_channel_2 ORDER BY week_end NULLS FIRST
        ) AS n,
        (run_date, user_type, session_channel_2) AS series
    FROM labelled
    GROUP BY run_date, week_end, user_type, session_channel_2
)
SELECT w.run_date, w.week_end, w.user_type, w.session_channel_2,
    w.users AS sub_count,
    prior.users AS last_wk_sub_count,
    w.n - 12 AS row_start,
    w.n AS row_end,
    w.users / nullif(prior.users, 0) - 1 AS last_wk_percent_change,
    w.users - prior.users AS last_wk_change,
    past.week_end AS past_90_week_end,
    past.n AS row_num,
    past.users AS moving_sub_count
FROM weeks w
LEFT JOIN weeks prior ON prior.series = w.series AND prior.n = w.n - 1
JOIN weeks past ON past.series = w.series AND w.n - past.n BETWEEN 0 AND 12
