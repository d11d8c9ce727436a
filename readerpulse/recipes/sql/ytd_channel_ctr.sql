SELECT *, sum(num_pclicks) OVER so_far / nullif(sum(num_pv) OVER so_far, 0) AS ytd_ctr
FROM ${monthly_channel_clicks}
WINDOW so_far AS (PARTITION BY session_channel_1, year ORDER BY month)
