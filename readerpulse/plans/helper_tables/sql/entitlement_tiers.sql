SELECT DISTINCT pageview_id, dt, tier FROM ${tiered_entitlements}
