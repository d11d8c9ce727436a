WITH period (first_day, last_day, report_year) AS (
    VALUES (DATE '2020-01-01', DATE '2023-12-31', 2022)
)
SELECT * FROM ${scorecard}
