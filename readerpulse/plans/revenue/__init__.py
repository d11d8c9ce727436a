"""Reports on affiliate revenue sources and click-through drivers."""

from readerpulse.plans.revenue.demand import ctr_change_drivers, deals_event_lift
from readerpulse.plans.revenue.earnings import (
    channel_revenue_allocation,
    content_type_earnings,
    page_earnings_bands,
    top_earning_pages,
)

__all__ = [
    "channel_revenue_allocation",
    "content_type_earnings",
    "ctr_change_drivers",
    "deals_event_lift",
    "page_earnings_bands",
    "top_earning_pages",
]
