SELECT DISTINCT subscription_id, tier FROM ${tiered_entitlements}
