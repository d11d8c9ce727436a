SELECT make_date(fiscal_year, fiscal_month, 1) AS month_year, count(*) AS pageview_rows
FROM pageviews
LEFT JOIN (SELECT DISTINCT * EXCLUDE (fiscal_week) FROM ${fiscal_weeks}) f
    ON f.week_end = date_trunc('week', date)::DATE + 6
GROUP BY ALL
