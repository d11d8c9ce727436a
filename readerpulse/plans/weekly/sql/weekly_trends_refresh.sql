WITH runs (run_date) AS (
    VALUES (DATE '2022-12-12'), (DATE '2022-12-19'), (DATE '2022-12-20'), (DATE '2022-12-26')
)
SELECT * FROM ${trend_bands}
