"""Channel attribution refined by each session's landing URL."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null, min_struct, total
from readerpulse.functions.dates import month_start
from readerpulse.functions.periods import Period
from readerpulse.functions.rules import landing_channel
from readerpulse.functions.traffic import product_clicks, url_parameter
from readerpulse.operators.events import (
    count_clicks,
    each_event_once,
    filter_site_events,
)
from readerpulse.operators.sessions import with_first_touch
from readerpulse.operators.subscribers import PAGEVIEW_KEY
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS, PAGEVIEWS
from readerpulse.sources.workspace import materialize

AGENT_SESSION_KEY = ["agent_id", "session_index"]
PAGE_INDEX = "agent_day_session_pageview_index"
# The page index resets at midnight and is not unique, so the other columns break ties.
LANDING_ORDER = [PAGE_INDEX, "date", "pageview_id"]
PAIRS_PER_BLOCK = 10_000


def _aggregate_tracked_views(
    events: DataFrame, campaigns: Mapping[str, str] = vocabulary.CAMPAIGN_CHANNELS
) -> DataFrame:
    """Aggregate ``events``, ``clicks`` and ``campaign`` per pageview, date and agent.

    The campaign is derived from the minimum URL. Attribution needs nothing else from the
    events, so the result is materialized once, without the URLs.
    """
    return materialize(
        events.withColumn("raw_url", F.col("url.raw"))
        .groupBy(*PAGEVIEW_KEY, "agent_id")
        .agg(
            F.count("*").alias("events"),
            F.sum(product_clicks()).alias("clicks"),
            landing_channel(min_struct("raw_url")["raw_url"], None, campaigns).alias(
                "campaign"
            ),
        )
    )


def _attribute_event_pageview_pairs(
    tracked_views: DataFrame, pageviews: DataFrame
) -> DataFrame:
    """Join events to pageview rows and assign each pair its refined ``session_channel_4``.

    Duplicate pairs are represented by one row with a ``weight`` to avoid join fan-out.
    """
    view_counts = pageviews.groupBy(
        *PAGEVIEW_KEY, "session_index", "session_channel_3"
    ).agg(
        min_struct(PAGE_INDEX)[PAGE_INDEX].alias(PAGE_INDEX),
        F.count("*").alias("views"),
    )
    attributed = with_first_touch(
        tracked_views.join(view_counts, PAGEVIEW_KEY),
        AGENT_SESSION_KEY,
        [*LANDING_ORDER, "campaign"],
        carried={"campaign": "landing_campaign"},
    )
    return attributed.select(
        *PAGEVIEW_KEY,
        F.coalesce("landing_campaign", "session_channel_3").alias("session_channel_4"),
        (F.col("events") * F.col("views")).alias("weight"),
    )


def channel_attribution(
    spark: SparkSession,
    data_dir: str,
    first_date: date = defaults.DEALS_FIRST_DAY,
    last_date: date = defaults.DEALS_LAST_DAY,
    channel: str | None = None,
    app_pattern: str = vocabulary.SITE_APP_PATTERN,
    campaigns: Mapping[str, str] = vocabulary.CAMPAIGN_CHANNELS,
) -> DataFrame:
    """Report daily views and clicks by channel for a date range, with campaigns broken out.

    Clicks are counted once per joined event and pageview row with the same pageview id, so
    duplicates inflate them; ``attribution_fanout_check`` measures this fan-out. If ``channel``
    is set, only pageviews with that ``session_channel_2`` are included.
    ``app_pattern`` filters the apps, and ``campaigns`` maps URL patterns to channels.
    """
    inputs = Inputs(spark, data_dir)
    period = Period(first_date, last_date)
    pageviews = inputs.read(PAGEVIEWS, period)
    if channel is not None:
        pageviews = pageviews.where(F.col("session_channel_2") == channel)
    tracked_views = _aggregate_tracked_views(
        filter_site_events(inputs.read(PAGE_EVENTS, period), app_pattern), campaigns
    )
    clicked_views = tracked_views.where(F.col("clicks") > 0)
    clicks = clicked_views.groupBy("pageview_id").agg(F.sum("clicks").alias("clicks"))
    return (
        _attribute_event_pageview_pairs(tracked_views, pageviews)
        .groupBy(*PAGEVIEW_KEY, "session_channel_4")
        .agg(F.sum("weight").alias("weight"))
        .join(clicks, "pageview_id", "left")
        .groupBy("date", "session_channel_4")
        .agg(
            F.count("*").alias("num_pv"),
            F.sum(F.col("weight") * F.col("clicks")).alias("num_pclicks"),
        )
        .orderBy("date", "session_channel_4")
    )


def channel_attribution_unique(
    spark: SparkSession,
    data_dir: str,
    first_date: date = defaults.DEALS_FIRST_DAY,
    last_date: date = defaults.DEALS_LAST_DAY,
) -> DataFrame:
    """Report channel attribution with pageviews and clicks deduplicated.

    Clicks are counted on their own date, and a pageview with conflicting channels is assigned
    the minimum, so the rows sum to the true totals of the matched pageviews.
    """
    inputs = Inputs(spark, data_dir)
    period = Period(first_date, last_date)
    events = filter_site_events(inputs.read(PAGE_EVENTS, period))
    return (
        _attribute_event_pageview_pairs(
            _aggregate_tracked_views(events), inputs.read(PAGEVIEWS, period)
        )
        .groupBy(*PAGEVIEW_KEY)
        .agg(F.min("session_channel_4").alias("session_channel_4"))
        .join(count_clicks(events, *PAGEVIEW_KEY, copies=False), PAGEVIEW_KEY, "left")
        .groupBy("date", "session_channel_4")
        .agg(F.count("*").alias("num_pv"), total("num_pclicks").alias("num_pclicks"))
        .orderBy("date", "session_channel_4")
    )


def pageview_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each tracked pageview to its session's landing page and campaign.

    Returns one row per joined event and pageview row, including duplicates. Duplicate pairs
    are grouped into blocks, which are distributed across tasks before being exploded into rows.
    """
    inputs = Inputs(spark, data_dir)
    event_counts = (
        filter_site_events(inputs.read(PAGE_EVENTS))
        .groupBy(*PAGEVIEW_KEY, "agent_id", F.col("url.raw").alias("raw_url"))
        .agg(F.count("*").alias("events"))
    )
    view_counts = (
        inputs.read(PAGEVIEWS)
        .groupBy(*PAGEVIEW_KEY, "session_index", PAGE_INDEX, "session_channel_3")
        .agg(F.count("*").alias("views"))
    )
    remaining_pair_counts = F.sequence(
        F.col("events") * F.col("views"), F.lit(1), F.lit(-PAIRS_PER_BLOCK)
    )
    blocks = materialize(
        event_counts.join(view_counts, PAGEVIEW_KEY)
        .withColumn("pairs_left", F.explode(remaining_pair_counts))
        .withColumn("block", F.xxhash64("pageview_id", "pairs_left"))
    )
    first_touch_cols = {
        "pageview_id": "first_session_pv",
        "raw_url": "first_session_url",
    }
    attributed = with_first_touch(
        blocks,
        AGENT_SESSION_KEY,
        [*LANDING_ORDER, "raw_url"],
        first_touch_cols,
        "block",
    )
    pair_index = F.explode(
        F.sequence(F.lit(1), F.least("pairs_left", F.lit(PAIRS_PER_BLOCK)))
    )
    refined_channel = landing_channel("first_session_url", F.col("session_channel_3"))
    return attributed.withColumn("pair", pair_index).select(
        "date",
        "pageview_id",
        *AGENT_SESSION_KEY,
        PAGE_INDEX,
        *first_touch_cols.values(),
        refined_channel.alias("session_channel_4"),
    )


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic and product clicks for every ``utm_campaign`` value in the URLs.

    Includes campaigns that the fixed landing URL patterns don't match.
    """
    campaign_events = (
        filter_site_events(Inputs(spark, data_dir).read(PAGE_EVENTS))
        .where(F.col("url.raw").contains("utm_campaign="))
        .withColumn("campaign", url_parameter("url.raw", "utm_campaign"))
        .where(all_not_null("campaign"))
        .withColumns({"month_start": month_start("date"), "clicks": product_clicks()})
    )
    return (
        each_event_once(
            campaign_events,
            "month_start",
            "campaign",
            "pageview_id",
            "agent_id",
            "clicks",
        )
        .groupBy("month_start", "campaign")
        .agg(
            F.count_distinct("pageview_id").alias("num_pv"),
            F.count_distinct("agent_id").alias("agents"),
            F.sum("clicks").alias("num_pclicks"),
        )
    )
