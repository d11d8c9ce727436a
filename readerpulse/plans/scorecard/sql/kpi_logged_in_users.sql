WITH weeks AS (
    SELECT fiscal_year AS year, fiscal_month AS month, fiscal_week,
        count(DISTINCT user_id) FILTER (reader_type <> 'anon') AS logged_in,
        count(DISTINCT user_id) FILTER (reader_type = 'anon') AS anonymous
    FROM reader_activity
    LEFT JOIN ${fiscal_weeks} f ON f.week_end = date_trunc('week', date)::DATE + 6
    WHERE date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT year, month, avg(logged_in) AS logged_in_users, avg(anonymous) AS anonymous_users
    FROM weeks
    GROUP BY ALL
)
SELECT m.*, avg(w.logged_in) AS ytd_logged_in_users
FROM months m
JOIN weeks w ON w.year IS NOT DISTINCT FROM m.year AND coalesce(w.month <= m.month, true)
GROUP BY ALL
