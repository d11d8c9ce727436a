"""Approximate distinct readers over long or many periods, using mergeable HyperLogLog sketches.

The fact tables are scanned once and only sketches are shuffled, so the cost after the scan is
independent of traffic volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import date_array, month_start
from readerpulse.functions.periods import LOOKBACK_DAYS
from readerpulse.functions.sketches import estimate_union_count, build_sketch
from readerpulse.operators.segments import sketch_segments
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS, READER_ACTIVITY
from readerpulse.sources.stored import (
    WriteDistribution,
    StoredTable,
    collect_distinct_dates,
)
from readerpulse.sources.workspace import materialize

GRAINS = ("week", "month", "year")
DAILY_SKETCH_SCHEMA = "date date, channel string, sketch binary, month_start date"


def store_daily_sketches(pageviews: DataFrame, sketch_table: StoredTable) -> None:
    """Merge pageviews into one stored sketch per date and channel. The merge is idempotent."""
    valid_views = pageviews.where(all_not_null("user_id", "date"))
    channel_views = valid_views.withColumnRenamed("session_channel_2", "channel")
    total_labels = {"channel": vocabulary.ALL_CHANNELS}
    daily_sketches = sketch_segments(
        channel_views, ["date"], total_labels, build_sketch("user_id")
    )
    daily_sketches = materialize(
        daily_sketches.withColumn("month_start", month_start("date"))
    )

    def merge_sketches(existing: DataFrame) -> DataFrame:
        grouped = existing.unionByName(daily_sketches).groupBy(
            "date", "channel", "month_start"
        )
        return grouped.agg(F.hll_union_agg("sketch").alias("sketch"))

    sketch_table.merge(
        DAILY_SKETCH_SCHEMA,
        collect_distinct_dates(daily_sketches, "month_start"),
        merge_sketches,
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers per channel for each week, month and year from daily sketches."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "channel", "sketch")
        .groupBy("grain", "period_start", "channel")
        .agg(estimate_union_count("sketch").alias("readers"))
    )


def reach_summary_rollup(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Store one sketch per day and channel, and roll them up into reach for longer periods.

    Incremental runs pass ``since`` to read only recent days; the result covers all stored days.
    """
    pageviews = Inputs(spark, data_dir).read(PAGEVIEWS)
    if since is not None:
        pageviews = pageviews.where(F.col("date") >= since)
    sketch_table = StoredTable(spark, target, "month_start", WriteDistribution.SUMMARY)
    store_daily_sketches(pageviews, sketch_table)
    return estimate_reach_by_period(sketch_table.read(DAILY_SKETCH_SCHEMA))


def estimate_rolling_users(
    daily_sketches: DataFrame, key: str, window_days: int
) -> DataFrame:
    """Estimate distinct ``users`` per rolling window from one ``sketch`` per key and ``date``.

    Dates are split into blocks of ``window_days`` days. Each window is then a suffix of one
    block plus a prefix of the next, so with cumulative unions from both ends of each block
    it needs only one more union, regardless of its length.
    """
    block_start = F.date_sub(
        "date", F.pmod(F.unix_date("date"), F.lit(window_days))
    ).alias("block")
    date_spine = (
        daily_sketches.select(key, block_start)
        .distinct()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .withColumn("date", F.date_add("block", F.col("offset")))
        .join(daily_sketches, [key, "date"], "left")
    )

    def build_cumulative_union(sort_order: Column) -> Column:
        block_window = Window.partitionBy(key, "block").orderBy(sort_order)
        return F.when(
            F.count("sketch").over(block_window) > 0,
            F.hll_union_agg("sketch").over(block_window),
        )

    cumulative_unions = {
        "head": build_cumulative_union(F.asc("date")),
        "tail": build_cumulative_union(F.desc("date")),
    }
    window_parts = F.array(
        F.struct("date", F.col("head").alias("sketch")),
        F.struct(
            F.date_add("date", window_days - 1).alias("date"),
            F.col("tail").alias("sketch"),
        ),
    )
    return (
        date_spine.withColumns(cumulative_unions)
        .select(key, F.inline(window_parts))
        .where(all_not_null("sketch"))
        .groupBy("date", key)
        .agg(estimate_union_count("sketch").alias("users"))
    )


def approx_trailing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 91-day audience size per reader type and date."""
    activity = (
        Inputs(spark, data_dir)
        .read(READER_ACTIVITY)
        .where(all_not_null("user_id", "date"))
    )
    user_activity = activity.withColumnRenamed("reader_type", "user_type")
    total_labels = {"user_type": vocabulary.ALL_USER_TYPES}
    daily_sketches = materialize(
        sketch_segments(user_activity, ["date"], total_labels, build_sketch("user_id"))
    )
    max_date = daily_sketches.agg(F.max("date")).first()[0]
    reach = estimate_rolling_users(daily_sketches, "user_type", LOOKBACK_DAYS)
    return reach.where(F.col("date") <= max_date).withColumnRenamed(
        "users", "readers_91d"
    )


def approx_audience_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reader overlap between each month and every later month.

    Joins only the monthly sketches, avoiding a reader-level self-join.
    """
    monthly_sketches = materialize(
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(all_not_null("user_id", "date"))
        .groupBy(month_start("date").alias("month"))
        .agg(build_sketch("user_id").alias("sketch"))
    )
    all_months = date_array(collect_distinct_dates(monthly_sketches, "month"))
    month_pairs = (
        monthly_sketches.toDF("earlier_month", "earlier")
        .withColumn("later_month", F.explode(all_months))
        .where(F.col("earlier_month") < F.col("later_month"))
        .join(monthly_sketches.toDF("later_month", "later"), "later_month")
        .withColumn(
            "either_readers", F.hll_sketch_estimate(F.hll_union("earlier", "later"))
        )
    )
    union_size = F.col("either_readers")
    overlap = (
        F.hll_sketch_estimate("earlier") + F.hll_sketch_estimate("later") - union_size
    )
    clamped_overlap = F.least(F.greatest(overlap, F.lit(0)), union_size).alias(
        "both_readers"
    )
    return month_pairs.select(
        "earlier_month", "later_month", union_size, clamped_overlap
    )
