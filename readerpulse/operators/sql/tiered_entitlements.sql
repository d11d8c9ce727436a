-- The entitlements that cover the product, each with its subscription tier.
SELECT e.*, tiers.tier
FROM entitlements e
LEFT JOIN (
    VALUES
        ('Guide', 'Guide Only'),
        ('Multi Products - Single Entitlement', 'Multi w/ Guide'),
        ('Multi Products - Multi Entitlement', 'ADA'),
        ('HD', 'HD')
) tiers (category, tier) ON tiers.category = e.financial_entitlements_category
WHERE contains(e.financial_entitlement_group, 'Guide')
