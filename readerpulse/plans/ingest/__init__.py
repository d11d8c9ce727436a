"""Ingestion jobs that load raw feeds into clean, up-to-date tables."""

from readerpulse.plans.ingest.content_clicks import content_ctr_refresh
from readerpulse.plans.ingest.events import page_events_load
from readerpulse.plans.ingest.pageviews import (
    pageviews_upsert,
    weekly_users_late_refresh,
)

__all__ = [
    "content_ctr_refresh",
    "page_events_load",
    "pageviews_upsert",
    "weekly_users_late_refresh",
]
