WITH months AS (
    SELECT year(date) AS year, month(date) AS month, sum(num_pclicks) AS clicks,
        sum(num_pv) AS views
    FROM page_ctr
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT m.year, m.month,
    m.clicks::BIGINT AS pclicks,
    m.clicks / nullif(m.views, 0) AS total_ctr,
    sum(so_far.clicks)::BIGINT AS ytd_pclicks,
    sum(so_far.clicks) / nullif(sum(so_far.views), 0) AS ytd_total_ctr
FROM months m
JOIN months so_far ON so_far.year = m.year AND so_far.month <= m.month
GROUP BY ALL
