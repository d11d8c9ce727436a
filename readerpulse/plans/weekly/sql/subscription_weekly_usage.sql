WITH entitled AS (
    SELECT *, dt + (7 - isodow(dt))::INTEGER AS week_end
    FROM ${tiered_entitlements}
    WHERE subscription_id IS NOT NULL AND pageview_id IS NOT NULL
)
SELECT week_end, subscription_id, min(tier) AS tier,
    count(DISTINCT e.pageview_id) AS entitled_pv, count(DISTINCT p.pageview_id) AS onsite_pv,
    count(DISTINCT p.date) AS onsite_days, count(DISTINCT p.user_id) AS onsite_users
FROM entitled e
LEFT JOIN pageviews p ON p.pageview_id = e.pageview_id AND p.date = e.dt
WHERE ingest_time::DATE <= week_end AND week_end <= DATE '2023-01-01'
GROUP BY ALL
