WITH period (first_day, last_day, report_year) AS (
    VALUES (DATE '2021-01-01', DATE '2022-11-30', 2022)
)
SELECT * FROM ${scorecard}
