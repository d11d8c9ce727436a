WITH active AS ${active_weeks},
weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM active
),
standing AS (
    SELECT w.week_end, a.user_id, bool_or(a.week_end = w.week_end) AS here,
        bool_or(a.week_end = w.week_end - 7) AS just_before,
        bool_or(a.week_end < w.week_end) AS ever_before
    FROM weeks w
    JOIN active a ON a.week_end <= w.week_end
    GROUP BY ALL
)
SELECT week_end, count(*) FILTER (here) AS active_users,
    count(*) FILTER (here AND NOT ever_before) AS new_users,
    count(*) FILTER (here AND just_before) AS retained_users,
    count(*) FILTER (here AND ever_before AND NOT just_before) AS returning_users,
    count(*) FILTER (just_before AND NOT here) AS lapsed_users
FROM standing
GROUP BY week_end
