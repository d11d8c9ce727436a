"""Approximate metrics computed from sketches at a fraction of the cost of exact aggregation."""

from readerpulse.plans.estimates.events import approx_arrival_delay, frequent_urls
from readerpulse.plans.estimates.reach import (
    approx_audience_carryover,
    approx_trailing_reach,
    reach_summary_rollup,
)

__all__ = [
    "approx_arrival_delay",
    "approx_audience_carryover",
    "approx_trailing_reach",
    "frequent_urls",
    "reach_summary_rollup",
]
