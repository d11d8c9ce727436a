"""Data quality checks on the source tables and the impact of their issues on the reports."""

from readerpulse.plans.quality.feeds import daily_source_volumes, label_variants
from readerpulse.plans.quality.report_effects import (
    attribution_fanout_check,
    fiscal_week_cut_effect,
    late_entitlement_restatement,
    net_adds_bridge,
    session_key_collisions,
)
from readerpulse.plans.quality.sources import (
    catalog_coverage,
    heavy_agents,
    pageview_source_coverage,
    source_tables_check,
    wau_source_reconciliation,
)

__all__ = [
    "attribution_fanout_check",
    "catalog_coverage",
    "daily_source_volumes",
    "fiscal_week_cut_effect",
    "heavy_agents",
    "label_variants",
    "late_entitlement_restatement",
    "net_adds_bridge",
    "pageview_source_coverage",
    "session_key_collisions",
    "source_tables_check",
    "wau_source_reconciliation",
]
