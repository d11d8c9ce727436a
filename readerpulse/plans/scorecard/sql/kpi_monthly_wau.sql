WITH weeks AS (
    SELECT fiscal_year AS year, fiscal_month AS month, fiscal_week, count(DISTINCT user_id) AS users
    FROM pageviews
    LEFT JOIN ${fiscal_weeks} f ON f.week_end = date_trunc('week', date)::DATE + 6
    WHERE date IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT year, month, avg(users) AS wau FROM weeks GROUP BY ALL)
SELECT m.year, m.month, m.wau, avg(w.users) AS ytd_wau
FROM months m
JOIN weeks w ON w.year IS NOT DISTINCT FROM m.year AND coalesce(w.month <= m.month, true)
GROUP BY ALL
