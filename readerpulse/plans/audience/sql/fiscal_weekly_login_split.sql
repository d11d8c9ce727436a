SELECT date_trunc('week', date)::DATE + 6 AS week_end, fiscal_year, fiscal_month, fiscal_week,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (reader_type = 'anon') AS num_anon,
    count(DISTINCT user_id) FILTER (reader_type <> 'anon') AS num_logged_in,
    num_anon + num_logged_in - count(DISTINCT user_id) FILTER (reader_type IS NOT NULL) AS num_both,
    active_users - count(DISTINCT user_id) FILTER (reader_type IS NOT NULL) AS num_untyped
FROM reader_activity
LEFT JOIN ${fiscal_weeks} f ON f.week_end = date_trunc('week', date)::DATE + 6
WHERE user_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, fiscal_year, fiscal_month, fiscal_week
