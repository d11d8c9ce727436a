"""Stored helper tables that simplify downstream queries. Each run fully overwrites its table."""

from readerpulse.plans.helper_tables.content import content_taxonomy, page_content_types
from readerpulse.plans.helper_tables.pageviews import (
    entitlement_tiers,
    pageview_facts,
    pageview_product_clicks,
    session_summary,
)
from readerpulse.plans.helper_tables.readers import reader_type_history

__all__ = [
    "content_taxonomy",
    "entitlement_tiers",
    "page_content_types",
    "pageview_facts",
    "pageview_product_clicks",
    "reader_type_history",
    "session_summary",
]
