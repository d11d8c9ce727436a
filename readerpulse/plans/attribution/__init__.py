"""Attribution of traffic, product clicks and subscribers to channels and campaigns."""

from readerpulse.plans.attribution.entries import (
    landing_page_performance,
    landing_rule_impact,
)
from readerpulse.plans.attribution.journeys import (
    channel_removal_effects,
    multi_touch_attribution,
)
from readerpulse.plans.attribution.landing import (
    campaign_traffic,
    channel_attribution,
    channel_attribution_unique,
    pageview_first_touch,
)

__all__ = [
    "campaign_traffic",
    "channel_attribution",
    "channel_attribution_unique",
    "channel_removal_effects",
    "landing_page_performance",
    "landing_rule_impact",
    "multi_touch_attribution",
    "pageview_first_touch",
]
