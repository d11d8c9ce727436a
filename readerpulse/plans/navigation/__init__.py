"""Reports on site navigation paths and page element usage."""

from readerpulse.plans.navigation.elements import interaction_element_usage
from readerpulse.plans.navigation.paths import (
    click_depth_from_home,
    page_importance,
    page_transitions,
)

__all__ = [
    "click_depth_from_home",
    "interaction_element_usage",
    "page_importance",
    "page_transitions",
]
