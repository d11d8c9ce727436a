"""Backfill weekly subscriber trend bands in a single pass over the fact tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import safe_divide
from readerpulse.functions.dates import week_end, week_number
from readerpulse.functions.periods import HISTORY_WEEKS, Period
from readerpulse.operators.segments import with_totals
from readerpulse.operators.subscribers import get_subscriber_pageviews, tier_column
from readerpulse.plans.weekly.history import SEGMENT_KEY, SEGMENT_TOTAL_LABELS
from readerpulse.plans.weekly.subscribers import get_weekly_table
from readerpulse.plans.weekly.trend_bands import FIRST_BANDED_YEAR, band_columns
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import ENTITLEMENTS, PAGEVIEWS

_ALL_RUNS_MASK = 2**HISTORY_WEEKS - 1


def _run_visibility_mask() -> Column:
    """Build a bitmask of the weekly runs that include an entitlement.

    Bit n represents the run n weeks after the pageview. Both the pageview date and the ingestion
    time must fall in a run's 13-week lookback, so a row that arrives two weeks late is excluded
    from the first two runs.
    """
    delay_weeks = (week_number(F.to_date("ingest_time")) - week_number("dt")).cast(
        "int"
    )
    full_mask = F.lit(_ALL_RUNS_MASK)
    return (
        F.when(F.abs(delay_weeks) >= HISTORY_WEEKS, 0)
        .when(
            delay_weeks >= 0,
            F.call_function("shiftleft", full_mask, delay_weeks).bitwiseAND(full_mask),
        )
        .otherwise(F.call_function("shiftright", full_mask, -delay_weeks))
    )


def compute_point_in_time_counts(
    pageviews: DataFrame, entitlements: DataFrame
) -> DataFrame:
    """Count ``users`` per segment as of each published ``week_end``, for ``age`` weeks earlier.

    Run visibility is tracked as one bitmask per user, so the facts are aggregated once and
    only the small table of counts is exploded across the 13 runs.
    """
    combined_mask = F.bit_or("runs").alias("runs")
    group_cols = ["view_week", *SEGMENT_KEY, "user_id"]
    entitlement_cols = [tier_column("user_type"), _run_visibility_mask().alias("runs")]
    views = get_subscriber_pageviews(
        pageviews, entitlements, *entitlement_cols, by=["session_channel_2"]
    )
    segment_users = (
        views.withColumn("view_week", week_end("date"))
        .groupBy(*group_cols)
        .agg(combined_mask)
    )
    users_with_totals = (
        with_totals(segment_users, SEGMENT_TOTAL_LABELS)
        .groupBy(*group_cols)
        .agg(combined_mask)
    )
    return (
        users_with_totals.groupBy("view_week", *SEGMENT_KEY, "runs")
        .agg(F.count("user_id").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS - 1))))
        .where(F.bit_get("runs", "age") == 1)
        .groupBy(
            F.date_add("view_week", 7 * F.col("age")).alias("week_end"),
            *SEGMENT_KEY,
            "age"
        )
        .agg(F.sum("users").alias("users"))
    )


def weekly_trends_backfill(
    spark: SparkSession,
    data_dir: str,
    first_week: date = defaults.FIRST_WEEK,
    last_week: date = defaults.LAST_WEEK,
    target: str | None = None,
    first_year: int = FIRST_BANDED_YEAR,
) -> DataFrame:
    """Backfill point-in-time trend bands for a range of weeks.

    The table has one row per week and segment. Only partitions in the range are overwritten, so
    an interrupted backfill is safe to rerun. Returns the stored rows for the range.
    """
    inputs = Inputs(spark, data_dir)
    backfill_period = Period(max(first_week, date(first_year, 1, 1)), last_week)
    scan_period = Period(
        Period.ending_on(backfill_period.first).first, backfill_period.last
    )
    counts = compute_point_in_time_counts(
        inputs.read(PAGEVIEWS, scan_period), inputs.read(ENTITLEMENTS, scan_period)
    )

    age_weeks = F.col("age")
    change_cols = {
        "last_wk_percent_change": safe_divide("sub_count", "last_wk_sub_count") - 1,
        "last_wk_change": F.col("sub_count") - F.col("last_wk_sub_count"),
    }
    bands = (
        counts.where(backfill_period.contains("week_end"))
        .groupBy("week_end", *SEGMENT_KEY)
        .agg(
            F.max(F.when(age_weeks == 0, F.col("users"))).alias("sub_count"),
            F.min_by("users", F.when(age_weeks > 0, age_weeks)).alias(
                "last_wk_sub_count"
            ),
            quartiles("users").alias("quartiles"),
        )
        .where(F.col("sub_count").isNotNull())
        .withColumns(change_cols | band_columns(Band.of("quartiles")))
        .drop("quartiles")
    )
    table = get_weekly_table(spark, target)
    table.replace_partitions(bands, backfill_period.sundays())
    return table.read_partitions(bands.schema, backfill_period.sundays())
