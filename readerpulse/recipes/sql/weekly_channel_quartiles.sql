WITH weeks AS ${weekly_channel_users}
SELECT w.*, quantile_cont(past.users::DOUBLE, 0.25) AS floor_users,
    quantile_cont(past.users::DOUBLE, 0.75) AS ceiling_users
FROM weeks w
JOIN weeks past ON past.session_channel_2 IS NOT DISTINCT FROM w.session_channel_2
    AND w.week_end - past.week_end BETWEEN 0 AND 84
GROUP BY ALL
