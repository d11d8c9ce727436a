WITH days AS (
    SELECT snapshot_date AS day, sum(subscriber_accounts) AS level
    FROM subscriber_snapshots
    WHERE snapshot_date IS NOT NULL AND financial_entitlement = 'Guide'
        AND subscriber_type IN ('Guide_Only', 'Digital_Multi-product')
    GROUP BY ALL
),
months AS (
    SELECT year(day) AS year, month(day) AS month,
        (list(level ORDER BY day)[-1] - list(level ORDER BY day)[1])::BIGINT AS net_adds
    FROM days
    GROUP BY ALL
)
SELECT m.*, sum(so_far.net_adds)::BIGINT AS ytd_net_adds
FROM months m
JOIN months so_far ON so_far.year = m.year AND so_far.month <= m.month
GROUP BY ALL
