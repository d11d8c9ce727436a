SELECT * EXCLUDE (month_year) FROM (
    WITH period (first_day, last_day, report_year) AS (
        VALUES (DATE '2020-01-01', DATE '2022-12-31', 2022)
    ),
    forecast AS (SELECT * FROM main.forecast WHERE false)
    SELECT * FROM ${scorecard}
)
WHERE metric_type = 'prior year'
