SELECT *, affiliate_earnings::DOUBLE / nullif(product_clicks, 0) AS epc FROM page_earnings
