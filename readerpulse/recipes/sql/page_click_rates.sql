SELECT * RENAME (session_channel_1 AS channel), num_pclicks / nullif(num_pv, 0) AS ctr,
    'actuals' AS metric_type
FROM page_ctr
