"""Weekly active user and subscriber reports, with bands to distinguish trends from noise."""

from readerpulse.plans.weekly.active_users import (
    weekly_active_users_exact,
    weekly_active_users_report,
    weekly_segment_cube,
)
from readerpulse.plans.weekly.backfill import weekly_trends_backfill
from readerpulse.plans.weekly.review import weekly_business_review
from readerpulse.plans.weekly.subscribers import (
    subscriber_wau_exact,
    subscriber_wau_report,
    subscribers_onsite_share,
)
from readerpulse.plans.weekly.trend_bands import (
    subscriber_trend_bands,
    weekly_trends_refresh,
)
from readerpulse.plans.weekly.usage import subscription_weekly_usage

__all__ = [
    "subscriber_trend_bands",
    "subscriber_wau_exact",
    "subscriber_wau_report",
    "subscribers_onsite_share",
    "subscription_weekly_usage",
    "weekly_active_users_exact",
    "weekly_active_users_report",
    "weekly_business_review",
    "weekly_segment_cube",
    "weekly_trends_backfill",
    "weekly_trends_refresh",
]
