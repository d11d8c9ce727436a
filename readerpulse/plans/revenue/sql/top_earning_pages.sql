WITH pages AS (
    SELECT date_trunc('month', date)::DATE AS month_start, ga_id,
        sum(affiliate_earnings)::DECIMAL(28, 2) AS aff_revenue
    FROM page_earnings
    WHERE ga_id IS NOT NULL AND date IS NOT NULL AND affiliate_earnings IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(aff_revenue) OVER (PARTITION BY month_start) AS month_revenue,
        row_number() OVER (PARTITION BY month_start ORDER BY aff_revenue DESC, ga_id) AS place
    FROM pages
)
SELECT r.month_start, r.place, r.ga_id, r.aff_revenue,
    r.aff_revenue::DOUBLE / nullif(r.month_revenue, 0)::DOUBLE AS revenue_share,
    earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.ga_id = r.ga_id AND earlier.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.place <= 20
