WITH runs AS (SELECT DATE '2022-12-26' AS run_date)
SELECT * FROM ${trend_bands}
