WITH firsts AS (
    SELECT DISTINCT ON (user_id) user_id, date_trunc('week', date)::DATE + 6 AS cohort_week,
        session_channel_2 AS first_channel
    FROM pageviews
    WHERE user_id IS NOT NULL AND date IS NOT NULL
    ORDER BY date, session_index NULLS LAST, session_channel_2 NULLS LAST
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_channel) AS cohort_users FROM firsts
)
SELECT cohort_week, first_channel, (week_end - cohort_week) // 7 AS weeks_since, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM members
JOIN ${active_weeks} USING (user_id)
GROUP BY cohort_week, first_channel, weeks_since, cohort_users
