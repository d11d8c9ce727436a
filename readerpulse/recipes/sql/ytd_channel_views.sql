SELECT *, avg(num_pv) OVER so_far AS ytd_mean_pv
FROM ${monthly_channel_clicks}
WINDOW so_far AS (PARTITION BY session_channel_1, year ORDER BY month)
