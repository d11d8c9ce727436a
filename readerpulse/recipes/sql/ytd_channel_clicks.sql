SELECT *, (sum(num_pclicks) OVER so_far)::BIGINT AS ytd_pclicks
FROM ${monthly_channel_clicks}
WINDOW so_far AS (PARTITION BY session_channel_1, year ORDER BY month)
