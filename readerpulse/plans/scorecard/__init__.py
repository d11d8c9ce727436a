"""The monthly scorecard of audience, revenue and subscriber metrics."""

from readerpulse.plans.scorecard.kpis import (
    kpi_affiliate_epc,
    kpi_engagement,
    kpi_logged_in_users,
    kpi_monthly_wau,
    kpi_net_adds,
    kpi_search_ctr,
    kpi_total_ctr,
)
from readerpulse.plans.scorecard.pacing import month_to_date_pacing
from readerpulse.plans.scorecard.release import scorecard_release_gate
from readerpulse.plans.scorecard.reports import (
    forecast_variance,
    monthly_scorecard,
    monthly_scorecard_history,
    scorecard_month_close,
)

__all__ = [
    "forecast_variance",
    "kpi_affiliate_epc",
    "kpi_engagement",
    "kpi_logged_in_users",
    "kpi_monthly_wau",
    "kpi_net_adds",
    "kpi_search_ctr",
    "kpi_total_ctr",
    "month_to_date_pacing",
    "monthly_scorecard",
    "monthly_scorecard_history",
    "scorecard_month_close",
    "scorecard_release_gate",
]
