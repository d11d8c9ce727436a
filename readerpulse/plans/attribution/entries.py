"""Landing page performance and the impact of changing campaign attribution rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import min_struct, named, safe_divide, total
from readerpulse.functions.dates import month_start
from readerpulse.functions.rules import landing_channel
from readerpulse.operators.events import count_clicks, filter_site_events
from readerpulse.operators.joins import join_null_safe
from readerpulse.operators.sessions import with_first_touch
from readerpulse.operators.subscribers import PAGEVIEW_KEY
from readerpulse.plans.attribution.landing import (
    AGENT_SESSION_KEY,
    LANDING_ORDER,
    PAGE_INDEX,
)
from readerpulse.plans.helper_tables.pageviews import summarise_sessions
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS, PAGEVIEWS
from readerpulse.sources.workspace import materialize

TRACKED_VIEW_KEY = [*PAGEVIEW_KEY, "agent_id"]


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly session, bounce and click metrics per landing page.

    Each session is counted once, in the month it started, with all its views and clicks. The
    landing page is null if no event of the session's first pageview has a ``ga_id``.
    """
    inputs = Inputs(spark, data_dir)
    metrics = {
        "sessions": F.count("*"),
        "bounced_sessions": F.count_if(F.col("num_pv") == 1),
        "clicking_sessions": F.count_if(F.col("num_pclicks") > 0),
        "num_pv": F.sum("num_pv"),
        "num_pclicks": F.sum("num_pclicks"),
    }
    group_keys = {
        "month_start": month_start("first_date"),
        "pageview_id": F.col("entry_pageview"),
    }
    # Pre-aggregate to avoid join skew from pageview ids that start many sessions.
    landing_metrics = (
        summarise_sessions(inputs).groupBy(*named(group_keys)).agg(*named(metrics))
    )
    events = filter_site_events(inputs.read(PAGE_EVENTS))
    pages = events.groupBy("pageview_id").agg(F.min("ga_id").alias("ga_id"))
    return (
        landing_metrics.join(pages, "pageview_id", "left")
        .groupBy("month_start", "ga_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("bounce_rate", safe_divide("bounced_sessions", "sessions"))
        .withColumn("clicks_per_session", safe_divide("num_pclicks", "sessions"))
    )


def _assign_channels_by_rules(
    events: DataFrame, pageviews: DataFrame, rule_sets: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return distinct tracked views with one channel column per rule set, named by its key.

    Only a view's minimum URL can be a landing URL, so it is mapped to a campaign up front and
    the URLs are dropped before the join.
    """
    campaigns = {
        name: landing_channel("least.url", None, rule_sets[name]) for name in rule_sets
    }
    tracked_views = (
        events.withColumn("url", F.col("url.raw"))
        .groupBy(*TRACKED_VIEW_KEY)
        .agg(min_struct("url").alias("least"))
        .select(*TRACKED_VIEW_KEY, F.struct(*named(campaigns)).alias("campaigns"))
    )
    session_views = pageviews.groupBy(
        *PAGEVIEW_KEY, "session_index", "session_channel_3"
    ).agg(min_struct(PAGE_INDEX)[PAGE_INDEX].alias(PAGE_INDEX))
    joined = materialize(tracked_views.join(session_views, PAGEVIEW_KEY))
    order_cols = [*LANDING_ORDER, "campaigns"]
    attributed = with_first_touch(
        joined, AGENT_SESSION_KEY, order_cols, carried={"campaigns": "landing"}
    )
    channels = {
        name: F.coalesce(F.col("landing")[name], "session_channel_3")
        for name in rule_sets
    }
    return attributed.select(*TRACKED_VIEW_KEY, *named(channels)).distinct()


def landing_rule_impact(
    spark: SparkSession,
    data_dir: str,
    current: Mapping[str, str] = vocabulary.CAMPAIGN_CHANNELS,
    proposed: Mapping[str, str] = vocabulary.PROPOSED_CAMPAIGN_CHANNELS,
    app_pattern: str = vocabulary.SITE_APP_PATTERN,
) -> DataFrame:
    """Report the traffic and clicks that would change channel under proposed campaign rules.

    ``current`` and ``proposed`` map landing URL patterns to channels, and the first match wins.
    Returns one row per month and channel pair, counting each pageview or event once per row.
    A pageview whose rows have conflicting channels is counted under each of them.
    """
    inputs = Inputs(spark, data_dir)
    events = filter_site_events(inputs.read(PAGE_EVENTS), app_pattern)
    rule_sets = {"current_channel": current, "proposed_channel": proposed}
    views = _assign_channels_by_rules(events, inputs.read(PAGEVIEWS), rule_sets)
    clicks = count_clicks(events, *TRACKED_VIEW_KEY, copies=False)
    channel_changed = ~F.col("current_channel").eqNullSafe(F.col("proposed_channel"))
    return (
        join_null_safe(views, clicks, TRACKED_VIEW_KEY, "left")
        .groupBy(
            month_start("date").alias("month_start"),
            *rule_sets,
            channel_changed.alias("moved")
        )
        .agg(
            F.count_distinct("pageview_id").alias("num_pv"),
            total("num_pclicks").alias("num_pclicks"),
        )
    )
