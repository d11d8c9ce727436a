WITH typed AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
        coalesce(content_type_1, 'Other') AS content_type_1,
        coalesce(content_type_2, 'Other') AS content_type_2, content_type_3,
        coalesce(affiliate_earnings, 0) AS earned, coalesce(product_clicks, 0) AS clicks
    FROM page_earnings
    LEFT JOIN ${page_content_types} USING (ga_id)
    WHERE date IS NOT NULL
)
SELECT month_start, depth::INTEGER AS depth,
    if(depth >= 1, content_type_1, NULL) AS content_type_1,
    if(depth >= 2, content_type_2, NULL) AS content_type_2,
    if(depth >= 3, content_type_3, NULL) AS content_type_3,
    sum(earned)::DECIMAL(28, 2) AS aff_revenue, sum(clicks)::BIGINT AS product_clicks,
    sum(earned)::DOUBLE / nullif(sum(clicks), 0) AS epc
FROM typed, range(4) depths (depth)
GROUP BY ALL
