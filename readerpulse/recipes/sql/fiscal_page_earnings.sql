SELECT * EXCLUDE (week_end)
FROM page_earnings
LEFT JOIN ${fiscal_weeks} f ON f.week_end = date_trunc('week', date)::DATE + 6
