"""Labels and patterns used in the source tables and reports.

All comparisons with these values are exact: case and whitespace matter. Patterns are SQL
``LIKE`` patterns, in which ``%`` matches any text and ``_`` matches any single character.
"""

PRODUCT = "Guide"
SITE_APP_PATTERN = "%guide%"
PRODUCT_CLICK_PATTERN = "%outbound_product%"

# Labels for the rollup rows of a dimension.
ALL_USER_TYPES = "All User Types"
ALL_CHANNELS = "All Channels"

# Reader types, from least to most engaged.
ANONYMOUS = "anon"
REGISTERED = "registered"
SUBSCRIBER = "subscriber"
READER_TYPES = (ANONYMOUS, REGISTERED, SUBSCRIBER)

# Entitlement category -> subscription tier.
ENTITLEMENT_TIERS = {
    "Guide": "Guide Only",
    "Multi Products - Single Entitlement": "Multi w/ Guide",
    "Multi Products - Multi Entitlement": "ADA",
    "HD": "HD",
}

# Subscriber types that count toward the product's net additions.
NET_ADD_SUBSCRIBER_TYPES = ("Guide_Only", "Digital_Multi-product")

# Landing URL pattern -> campaign channel. The first match wins.
CAMPAIGN_CHANNELS = {
    "%daily-brief%": "Daily Brief",
    "%edit_promo_%": "Promo Emails",
}

# Proposed revision of the rules above: a different precedence and two more campaigns.
PROPOSED_CAMPAIGN_CHANNELS = {
    "%edit_promo_%": "Promo Emails",
    "%daily-brief%": "Daily Brief",
    "%gift-finder%": "Gift Finder",
    "%weekend%picks%": "Weekend Picks",
}

# Page id prefix -> leaf content type, overriding the page type in the catalog.
LEAF_OVERRIDES = {"CL": "Collective", "PO": "Blog"}

# Mid-level content type -> its leaf types.
CONTENT_GROUPS = {
    "Core Review": (
        "Buying Guide",
        "Review",
        "Single",
        "Subjective",
        "Temporary Template",
    ),
    "Non-Core Review": ("Collective", "How To", "Listicle", "Staff Pick"),
    "Site Navigation": ("Home", "Search", "Leaderboard", "Section", "404", "All"),
    "Blog": ("Blog",),
    "List": ("List",),
    "Deals Page": ("Special Event",),
}
OTHER_CONTENT = "Other"

# Top-level content type -> its mid-level types. Unlisted mid-level types map to themselves.
CONTENT_FAMILIES = {"Review": ("Core Review", "Non-Core Review")}

HOME_PAGE_TYPE = "Home"

# The channels that account for nearly all traffic, with a short name for use in column names.
MAIN_CHANNELS = {
    "Organic Search": "organic",
    "Paid Search": "paid",
    "Direct": "direct",
    "Referral": "referral",
    "Email": "email",
    "Social": "social",
}
