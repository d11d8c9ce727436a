WITH runs AS (SELECT DATE '2022-01-03' + 7 * n::INTEGER AS run_date FROM range(52) weeks (n))
SELECT DISTINCT * EXCLUDE (past_90_week_end) FROM ${trend_bands}
