SELECT fiscal_year, fiscal_month,
    sum(coalesce(e.affiliate_earnings, 0))::DECIMAL(28, 2) AS aff_revenue,
    sum(coalesce(e.product_clicks, 0))::BIGINT AS product_clicks,
    aff_revenue::DOUBLE / nullif(sum(e.product_clicks), 0) AS epc
FROM page_earnings e
LEFT JOIN (SELECT DISTINCT * EXCLUDE (fiscal_week) FROM ${fiscal_weeks}) f
    ON f.week_end = date_trunc('week', e.date)::DATE + 6
GROUP BY fiscal_year, fiscal_month
