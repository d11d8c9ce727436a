WITH weeks AS ${weekly_channel_users}
SELECT w.*, year(w.week_end) AS year, month(w.week_end) AS month, avg(so_far.users) AS ytd_mean
FROM weeks w
JOIN weeks so_far ON so_far.session_channel_2 IS NOT DISTINCT FROM w.session_channel_2
    AND so_far.week_end BETWEEN date_trunc('year', w.week_end) AND last_day(w.week_end)
GROUP BY ALL
