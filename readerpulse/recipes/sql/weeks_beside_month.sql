SELECT *, year(week_end) AS year, month(week_end) AS month,
    avg(users) OVER (PARTITION BY session_channel_2, year, month) AS month_mean
FROM ${weekly_channel_users}
