SELECT DISTINCT pageview_id, date, user_id, tier
FROM pageviews
JOIN (SELECT DISTINCT pageview_id, dt AS date, tier FROM ${tiered_entitlements})
    USING (pageview_id, date)
