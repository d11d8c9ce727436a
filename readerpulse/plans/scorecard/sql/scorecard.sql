-- The scorecard of `period.report_year` over the facts dated within the one row of `period`.
WITH metrics AS (
    SELECT * EXCLUDE (anonymous_users), (SELECT report_year FROM period) - year AS years_ago
    FROM ${monthly_metrics}
),
scenarios AS (
    SELECT * FROM forecast WHERE metric_type IS NOT NULL
    UNION ALL BY NAME
    SELECT year + years_ago AS year, ['actuals', 'prior year'][years_ago + 1] AS metric_type,
        COLUMNS(lambda name: name NOT LIKE 'ytd%' AND name NOT LIKE 'year%')
    FROM metrics
    WHERE years_ago IN (0, 1)
    UNION ALL BY NAME
    SELECT year, month, 'YTD averages' AS metric_type, COLUMNS('^ytd_(.*)') AS '\1'
    FROM metrics
    WHERE years_ago = 0
)
SELECT *,
    CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END
        AS month_year
FROM scenarios
