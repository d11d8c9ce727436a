WITH months AS (
    SELECT year(date) AS year, month(date) AS month, sum(affiliate_earnings) AS earned,
        sum(product_clicks) AS clicks
    FROM page_earnings
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT m.year, m.month,
    m.earned::DOUBLE AS aff_revenue,
    m.earned::DOUBLE / nullif(m.clicks, 0) AS epc,
    sum(so_far.earned)::DOUBLE AS ytd_aff_revenue,
    sum(so_far.earned)::DOUBLE / nullif(sum(so_far.clicks), 0) AS ytd_epc
FROM months m
JOIN months so_far ON so_far.year = m.year AND so_far.month <= m.month
GROUP BY ALL
