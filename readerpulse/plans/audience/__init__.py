"""Audience reports: identity resolution, reach and retention."""

from readerpulse.plans.audience.identity import identity_stitching
from readerpulse.plans.audience.reach import (
    channel_audience_overlap,
    fiscal_weekly_login_split,
    rolling_active_users,
    ytd_unique_readers,
)
from readerpulse.plans.audience.retention import (
    subscription_funnel,
    weekly_activity_streaks,
    weekly_cohort_retention,
    weekly_growth_accounting,
)

__all__ = [
    "channel_audience_overlap",
    "fiscal_weekly_login_split",
    "identity_stitching",
    "rolling_active_users",
    "subscription_funnel",
    "weekly_activity_streaks",
    "weekly_cohort_retention",
    "weekly_growth_accounting",
    "ytd_unique_readers",
]
