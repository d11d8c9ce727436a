-- Every pair of a pageview row and an entitlement under which it was made.
SELECT p.*, e.tier, e.ingest_time::DATE AS ingested_on,
    date_trunc('week', p.date)::DATE + 6 AS week_end
FROM pageviews p
JOIN ${tiered_entitlements} e ON e.pageview_id = p.pageview_id AND e.dt = p.date
