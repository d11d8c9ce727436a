WITH weeks AS ${numbered_channel_weeks}
SELECT w.session_channel_2, w.week_end, w.users, past.week_end AS past_week_end,
    past.users AS past_users
FROM weeks w
JOIN weeks past ON past.session_channel_2 IS NOT DISTINCT FROM w.session_channel_2
    AND w.row_end - past.row_end BETWEEN 0 AND 12
