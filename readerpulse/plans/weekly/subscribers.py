"""Weekly active subscribers by entitlement tier and channel."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import week_end
from readerpulse.functions.periods import Period, follows_complete_week, yesterday
from readerpulse.operators.joins import join_as_of
from readerpulse.operators.segments import count_segment_users
from readerpulse.operators.subscribers import get_subscriber_pageviews, tier_column
from readerpulse.plans.weekly.history import (
    HISTORY_SCHEMA,
    SEGMENT_TOTAL_LABELS,
    build_weekly_history,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import ENTITLEMENTS, PAGEVIEWS, SUBSCRIBER_SNAPSHOTS
from readerpulse.sources.stored import WriteDistribution, StoredTable


def get_weekly_table(spark: SparkSession, path: str | None) -> StoredTable:
    """Return a report table partitioned by ``week_end``."""
    return StoredTable(spark, path, "week_end", WriteDistribution.SUMMARY)


def get_weeks_to_publish(run_date: date) -> list[date]:
    """Return the week that ended the day before ``run_date``, or an empty list if none did."""
    return [yesterday(run_date)] if follows_complete_week(run_date) else []


def build_subscriber_history(
    inputs: Inputs,
    run_date: date,
    exact: bool,
    product: str = vocabulary.PRODUCT,
    tiers: Mapping[str, str] = vocabulary.ENTITLEMENT_TIERS,
) -> DataFrame:
    """Build the latest week's report, with one row per subscriber segment and trailing week.

    Pageviews are filtered to the 13-week lookback by date, and entitlements by ingestion time.
    """
    lookback = Period.before(run_date)
    pageviews = inputs.read(PAGEVIEWS, lookback)
    entitlements = inputs.read(ENTITLEMENTS, lookback)
    views = get_subscriber_pageviews(
        pageviews,
        entitlements,
        tier_column("user_type", tiers),
        by=["session_channel_2"],
        product=product,
    )
    weekly_views = views.withColumn("week_end", week_end("date"))
    history = build_weekly_history(
        count_segment_users(weekly_views, ["week_end"], SEGMENT_TOTAL_LABELS, exact)
    )
    return history.where(F.col("week_end").isin(get_weeks_to_publish(run_date)))


def store_subscriber_history(
    inputs: Inputs, run_date: date, history_table: StoredTable, exact: bool, **kwargs
) -> None:
    """Overwrite the run's history partition on Mondays. On other days, only validate inputs."""
    inputs.check(ENTITLEMENTS, PAGEVIEWS)
    if weeks := get_weeks_to_publish(run_date):
        history_table.replace_partitions(
            build_subscriber_history(inputs, run_date, exact, **kwargs), weeks
        )


def subscriber_wau_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    target: str | None = None,
    exact: bool = False,
    product: str = vocabulary.PRODUCT,
    tiers: Mapping[str, str] = vocabulary.ENTITLEMENT_TIERS,
) -> DataFrame:
    """Write and return the past week's active subscriber counts by tier and channel.

    The week is written as one partition of the history table at ``target``; other partitions are
    unchanged. Non-Monday runs write nothing and return no rows. Subscribers are users entitled
    to ``product``, and ``tiers`` maps their entitlement categories to tiers.
    """
    inputs = Inputs(spark, data_dir)
    history_table = get_weekly_table(spark, target)
    store_subscriber_history(
        inputs, run_date, history_table, exact, product=product, tiers=tiers
    )
    return history_table.read_partitions(HISTORY_SCHEMA, get_weeks_to_publish(run_date))


def subscriber_wau_exact(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Preview the subscriber report with exact counts, without writing it."""
    return build_subscriber_history(Inputs(spark, data_dir), run_date, exact=True)


def subscribers_onsite_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly onsite subscribers as a share of entitled accounts.

    An as-of join matches each week to the latest account snapshot on or before its Sunday.
    """
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.read(PAGEVIEWS).where(all_not_null("user_id"))
    onsite_counts = (
        get_subscriber_pageviews(pageviews, inputs.read(ENTITLEMENTS))
        .groupBy(week_end("date").alias("week_end"))
        .agg(F.count_distinct("user_id").alias("onsite_subscribers"))
    )
    account_counts = (
        inputs.read(SUBSCRIBER_SNAPSHOTS)
        .where(F.col("financial_entitlement") == vocabulary.PRODUCT)
        .where(all_not_null("snapshot_date", "subscriber_accounts"))
        .groupBy("snapshot_date")
        .agg(F.sum("subscriber_accounts").alias("entitled_accounts"))
    )
    weekly_counts = join_as_of(
        onsite_counts, "week_end", account_counts, "snapshot_date"
    )
    return weekly_counts.withColumn(
        "onsite_share", safe_divide("onsite_subscribers", "entitled_accounts")
    )
