"""Structured Streaming jobs that incrementally update output tables.

Each job reads its source directory as a file stream, processes the files added since its last
run, updates the table at ``target`` and returns that table. If ``poll_seconds`` is set, it keeps
polling for new files until stopped. The checkpoint is stored alongside the table, so each run
resumes where the previous one stopped and counts every row exactly once. Late data is never
dropped, and results do not depend on arrival order.
"""

from readerpulse.streaming.audience import (
    stream_channel_movement,
    stream_session_first_touch,
    stream_subscriber_activity,
    stream_weekly_active_users,
)
from readerpulse.streaming.earnings import stream_fiscal_earnings
from readerpulse.streaming.events import (
    stream_agent_visits,
    stream_hourly_product_clicks,
    stream_product_click_feed,
)

__all__ = [
    "stream_agent_visits",
    "stream_channel_movement",
    "stream_fiscal_earnings",
    "stream_hourly_product_clicks",
    "stream_product_click_feed",
    "stream_session_first_touch",
    "stream_subscriber_activity",
    "stream_weekly_active_users",
]
