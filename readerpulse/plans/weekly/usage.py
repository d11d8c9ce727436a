"""Weekly usage per subscription, both onsite and across all of the publisher's sites."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import week_end
from readerpulse.functions.periods import Period, follows_complete_week
from readerpulse.operators.joins import join_salted
from readerpulse.operators.subscribers import (
    PAGEVIEW_KEY,
    get_entitled_pageviews,
    tier_column,
)
from readerpulse.sources.catalog_tables import CatalogTable
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import ENTITLEMENTS, PAGEVIEWS

USAGE_SCHEMA = """
    week_end date, subscription_id bigint, tier string, entitled_pv bigint, onsite_pv bigint,
    onsite_days bigint, onsite_users bigint
"""


def weekly_usage(
    inputs: Inputs, week_ends: Period, product: str, tiers: Mapping[str, str]
) -> DataFrame:
    """Aggregate usage per subscription and week, reading only weeks that end in ``week_ends``.

    Late-arriving entitlements (ingested after their week's Sunday) are excluded, so a backfill
    uses the same entitlements as the original Monday run.
    """
    scan_period = Period(week_ends.widened(6).first, week_ends.last)
    on_time_entitlements = (
        inputs.read(ENTITLEMENTS, Period(None, scan_period.last))
        .where(
            all_not_null("subscription_id", "pageview_id") & scan_period.contains("dt")
        )
        .where(
            week_ends.contains(week_end("dt"))
            & (F.to_date("ingest_time") <= week_end("dt"))
        )
    )
    entitled_views = get_entitled_pageviews(
        on_time_entitlements,
        F.col("subscription_id"),
        tier_column(tiers=tiers),
        product=product,
    )
    onsite_views = (
        inputs.read(PAGEVIEWS, scan_period).select(*PAGEVIEW_KEY, "user_id").distinct()
    )
    onsite_views = onsite_views.withColumn("onsite", F.lit(True))
    is_onsite = F.col("onsite")
    return (
        join_salted(
            entitled_views, onsite_views, PAGEVIEW_KEY, spread_by="subscription_id"
        )
        .groupBy(week_end("date").alias("week_end"), "subscription_id")
        .agg(
            F.min("tier").alias("tier"),
            F.count_distinct("pageview_id").alias("entitled_pv"),
            F.count_distinct(F.when(is_onsite, F.col("pageview_id"))).alias(
                "onsite_pv"
            ),
            F.count_distinct(F.when(is_onsite, F.col("date"))).alias("onsite_days"),
            F.count_distinct("user_id").alias("onsite_users"),
        )
    )


def subscription_weekly_usage(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.USAGE_RUN_DATES,
    backfill: tuple[date | None, date | None] | None = defaults.USAGE_BACKFILL_WEEKS,
    table: str | None = None,
    product: str = vocabulary.PRODUCT,
    tiers: Mapping[str, str] = vocabulary.ENTITLEMENT_TIERS,
) -> DataFrame:
    """Update the weekly usage table, used to find paying subscribers who only read offsite.

    ``table`` names a catalog table partitioned by ``week_end``, which is created if missing.
    Weeks ending in the optional ``backfill`` range are written first. Each Monday in
    ``run_dates`` then overwrites the partition for the week just ended; other days are skipped.
    A failed run does not lose existing partitions. Returns the full table.
    """
    inputs = Inputs(spark, data_dir)
    usage_table = CatalogTable(spark, table, USAGE_SCHEMA, "week_end")
    periods = [Period(*backfill)] if backfill else []
    periods += [
        Period.before(run_date, days=1)
        for run_date in run_dates
        if follows_complete_week(run_date)
    ]
    for week_ends in periods:
        usage_table.replace_period(
            weekly_usage(inputs, week_ends, product, tiers), week_ends
        )
    return usage_table.read()
