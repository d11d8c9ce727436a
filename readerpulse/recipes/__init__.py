"""Short, tested examples of common queries, each demonstrating one building block.

Use the closest recipe as a starting point for a new report.
"""

from readerpulse.recipes.combining import (
    commerce_metrics,
    entitled_pageviews,
    event_interactions,
    fiscal_page_earnings,
    full_year_scorecard,
    pageviews_with_clicks,
    prior_year_metrics,
    statuses_with_channels,
    user_sightings,
)
from readerpulse.recipes.deriving import (
    activity_ages,
    catalog_hierarchy,
    catalog_leaves,
    clicks_against_target,
    daily_page_epc,
    earnings_months,
    event_campaigns,
    event_dates,
    event_openings,
    page_prefixes,
    pageview_date_parts,
    pageview_report_dates,
    pageview_session_keys,
    pageview_weeks,
    subscription_tiers,
)
from readerpulse.recipes.selecting import (
    event_headers,
    implausible_page_clicks,
    last_month_earnings,
    page_click_rates,
    page_clicks_of_year,
    pageviews_between,
    reader_days,
    recent_reader_activity,
    recently_ingested_entitlements,
    reportable_user_types,
    site_app_events,
    sorted_catalog,
)
from readerpulse.recipes.storing import (
    store_channel_weeks,
    store_earnings_by_month,
    store_page_ctr,
)
from readerpulse.recipes.totals import (
    channel_sessions,
    daily_page_product_clicks,
    daily_pages_per_reader,
    daily_readers_by_type,
    estimated_weekly_channel_users,
    fiscal_month_pageviews,
    lifetime_page_ctr,
    monthly_channel_clicks,
    weekly_channel_users,
    weekly_pages_by_segment,
)
from readerpulse.recipes.trends import (
    latest_channel_change,
    numbered_channel_weeks,
    pageview_session_entries,
    weekly_account_levels,
    weekly_channel_change,
    weekly_channel_fences,
    weekly_channel_history,
    weekly_channel_movement,
    weekly_channel_quartiles,
    weeks_beside_month,
    weeks_beside_year,
    ytd_channel_clicks,
    ytd_channel_ctr,
    ytd_channel_views,
)

__all__ = [
    "activity_ages",
    "catalog_hierarchy",
    "catalog_leaves",
    "channel_sessions",
    "clicks_against_target",
    "commerce_metrics",
    "daily_page_epc",
    "daily_page_product_clicks",
    "daily_pages_per_reader",
    "daily_readers_by_type",
    "earnings_months",
    "entitled_pageviews",
    "estimated_weekly_channel_users",
    "event_campaigns",
    "event_dates",
    "event_headers",
    "event_interactions",
    "event_openings",
    "fiscal_month_pageviews",
    "fiscal_page_earnings",
    "full_year_scorecard",
    "implausible_page_clicks",
    "last_month_earnings",
    "latest_channel_change",
    "lifetime_page_ctr",
    "monthly_channel_clicks",
    "numbered_channel_weeks",
    "page_click_rates",
    "page_clicks_of_year",
    "page_prefixes",
    "pageview_date_parts",
    "pageview_report_dates",
    "pageview_session_entries",
    "pageview_session_keys",
    "pageview_weeks",
    "pageviews_between",
    "pageviews_with_clicks",
    "prior_year_metrics",
    "reader_days",
    "recent_reader_activity",
    "recently_ingested_entitlements",
    "reportable_user_types",
    "site_app_events",
    "sorted_catalog",
    "statuses_with_channels",
    "store_channel_weeks",
    "store_earnings_by_month",
    "store_page_ctr",
    "subscription_tiers",
    "user_sightings",
    "weekly_account_levels",
    "weekly_channel_change",
    "weekly_channel_fences",
    "weekly_channel_history",
    "weekly_channel_movement",
    "weekly_channel_quartiles",
    "weekly_channel_users",
    "weekly_pages_by_segment",
    "weeks_beside_month",
    "weeks_beside_year",
    "ytd_channel_clicks",
    "ytd_channel_ctr",
    "ytd_channel_views",
]
