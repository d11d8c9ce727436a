"""Helper tables at pageview or session grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, max_struct, min_struct, total
from readerpulse.functions.dates import month_start
from readerpulse.functions.traffic import product_clicks
from readerpulse.operators.events import (
    count_clicks,
    each_event_once,
    filter_site_events,
)
from readerpulse.operators.joins import join_lookup
from readerpulse.operators.keys import require_unique
from readerpulse.operators.subscribers import (
    PAGEVIEW_KEY,
    get_entitled_pageviews,
    tier_column,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import ENTITLEMENTS, PAGE_EVENTS, PAGEVIEWS, USER_TYPES
from readerpulse.sources.stored import StoredTable

SESSION_KEY = ["user_id", "session_index"]


def entitlement_tiers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of entitled pageviews, one row per pageview, day and subscription tier."""
    tiers = get_entitled_pageviews(
        Inputs(spark, data_dir).read(ENTITLEMENTS), tier_column()
    )
    return StoredTable(spark, target).replace(tiers.withColumnRenamed("date", "dt"))


def pageview_product_clicks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write product click counts per pageview and date, including duplicate events."""
    events = filter_site_events(Inputs(spark, data_dir).read(PAGE_EVENTS))
    clicks = count_clicks(events, "date", "pageview_id", copies=True)
    return StoredTable(spark, target).replace(clicks)


def pageview_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a fact table that joins four sources into one row per pageview and date.

    Each source is aggregated to one row per join key first, so duplicates cause neither
    fan-out nor skew. The table is partitioned by month.
    """
    inputs = Inputs(spark, data_dir)
    latest = max_struct("loaded_at", "session_channel_2", "user_id").alias("latest")
    pageviews = inputs.read(PAGEVIEWS).where(all_not_null(*PAGEVIEW_KEY))
    pageviews = pageviews.groupBy(*PAGEVIEW_KEY).agg(latest)
    entitled = get_entitled_pageviews(inputs.read(ENTITLEMENTS)).withColumn(
        "entitled", F.lit(True)
    )
    events = (
        filter_site_events(inputs.read(PAGE_EVENTS))
        .transform(
            each_event_once, *PAGEVIEW_KEY, "ga_id", product_clicks().alias("clicks")
        )
        .groupBy(*PAGEVIEW_KEY)
        .agg(F.min("ga_id").alias("ga_id"), F.sum("clicks").alias("clicks"))
    )
    user_types = inputs.read(USER_TYPES).groupBy("pageview_id")
    user_types = user_types.agg(F.max("user_type_2").alias("user_type"))
    facts = (
        pageviews.join(entitled, PAGEVIEW_KEY, "left")
        .join(events, PAGEVIEW_KEY, "left")
        .join(user_types, "pageview_id", "left")
        .select(
            *PAGEVIEW_KEY,
            "latest.user_id",
            "latest.session_channel_2",
            "user_type",
            F.col("entitled").isNotNull().alias("entitled"),
            "ga_id",
            F.zeroifnull("clicks").alias("num_pclicks"),
            month_start("date").alias("month_start"),
        )
    )
    stored_facts = StoredTable(spark, target, "month_start").replace(facts)
    require_unique(stored_facts, PAGEVIEW_KEY)
    return stored_facts.drop("month_start")


def summarise_sessions(inputs: Inputs) -> DataFrame:
    """Return each session's dates, view and click counts, entry channel and ``entry_pageview``."""
    sort_cols = [
        "date",
        "agent_day_session_pageview_index",
        "pageview_id",
        "session_channel_2",
    ]
    pageviews = (
        inputs.read(PAGEVIEWS)
        .where(all_not_null(*SESSION_KEY, *PAGEVIEW_KEY))
        .groupBy(*SESSION_KEY, "pageview_id")
        .agg(
            min_struct(*sort_cols, nulls_last=True).alias("entry"),
            F.max("date").alias("last_date"),
        )
    )
    clicks = count_clicks(
        filter_site_events(inputs.read(PAGE_EVENTS)), "pageview_id", copies=False
    )
    entry = F.min("entry")
    return (
        join_lookup(pageviews, clicks, "pageview_id")
        .groupBy(*SESSION_KEY)
        .agg(
            entry["date"].alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("num_pv"),
            entry["session_channel_2"].alias("entry_channel"),
            total("num_pclicks").alias("num_pclicks"),
            entry["pageview_id"].alias("entry_pageview"),
        )
    )


def session_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per session with its date range, entry channel, and view and click counts."""
    sessions = summarise_sessions(Inputs(spark, data_dir))
    return StoredTable(spark, target).replace(sessions.drop("entry_pageview"))
