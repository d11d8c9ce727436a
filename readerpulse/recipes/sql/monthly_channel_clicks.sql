SELECT session_channel_1, year(date) AS year, month(date) AS month,
    sum(num_pclicks)::BIGINT AS num_pclicks, sum(num_pv)::BIGINT AS num_pv
FROM page_ctr
WHERE date IS NOT NULL
GROUP BY ALL
