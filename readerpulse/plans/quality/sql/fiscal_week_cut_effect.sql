WITH views AS (
    SELECT fiscal_year, fiscal_month, week_end, user_id,
        year(date) = fiscal_year AND month(date) = fiscal_month AS inside
    FROM pageviews
    JOIN ${fiscal_weeks} f ON f.week_end = date_trunc('week', date)::DATE + 6
    WHERE user_id IS NOT NULL
),
weeks AS (
    SELECT fiscal_year, fiscal_month, week_end, count(DISTINCT user_id) AS whole,
        count(DISTINCT user_id) FILTER (inside) AS kept, bool_and(inside) AS intact
    FROM views
    GROUP BY ALL
)
SELECT fiscal_year AS year, fiscal_month AS month, avg(whole) AS whole_wau,
    avg(kept) FILTER (kept > 0) AS cut_wau, count(*) FILTER (NOT intact) AS cut_weeks
FROM weeks
GROUP BY ALL
