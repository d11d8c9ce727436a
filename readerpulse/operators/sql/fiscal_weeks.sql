-- The fiscal calendar with one row per week.
SELECT DISTINCT fiscal_week_end_date AS week_end, fiscal_year, fiscal_month, fiscal_week
FROM fiscal_calendar
