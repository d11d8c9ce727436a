WITH numbered AS (
    SELECT *,
        week_end - 7 * (row_number() OVER (PARTITION BY user_id ORDER BY week_end))::INTEGER
            AS island
    FROM ${active_weeks}
    WHERE week_end < DATE '2022-12-26'
),
streaks AS (
    SELECT user_id, count(*) AS weeks, max(week_end) AS last_week
    FROM numbered
    GROUP BY user_id, island
)
SELECT user_id, sum(weeks)::BIGINT AS active_weeks, max(weeks) AS longest_streak,
    last(last_week ORDER BY weeks, last_week) AS longest_streak_end,
    coalesce(max(weeks) FILTER (last_week = DATE '2022-12-25'), 0) AS current_streak
FROM streaks
GROUP BY user_id
