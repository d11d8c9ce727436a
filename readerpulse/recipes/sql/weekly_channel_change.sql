SELECT *, lag(users) OVER (PARTITION BY session_channel_2 ORDER BY week_end) AS previous,
    users - previous AS change, users / nullif(previous, 0) - 1 AS relative_change
FROM ${weekly_channel_users}
