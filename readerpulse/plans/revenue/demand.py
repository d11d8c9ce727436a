"""Drivers of click-through rate (CTR) and traffic: traffic mix and deals events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, safe_divide, total
from readerpulse.functions.dates import DAYS_IN_52_WEEKS, month_start
from readerpulse.functions.periods import Period
from readerpulse.operators.series import trailing_days_window, lag_by_days
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CTR, PAGEVIEWS

BASELINE_WEEKS = 4


def ctr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month CTR change into mix and rate effects per segment.

    The mix effect is the change in traffic share times the previous month's CTR. The rate effect
    is the change in CTR times the current share. Together they sum to the total change.
    """
    segment_keys = ["session_channel_1", "content_type_1"]
    month_window = Window.partitionBy("month_start")
    segments = (
        Inputs(spark, data_dir)
        .read(PAGE_CTR)
        .where(all_not_null("date") & (F.col("num_pv") > 0))
        .groupBy(month_start("date").alias("month_start"), *segment_keys)
        .agg(F.sum("num_pv").alias("views"), total("num_pclicks").alias("clicks"))
        .withColumn("pv_share", safe_divide("views", F.sum("views").over(month_window)))
        .withColumn("ctr", safe_divide("clicks", "views"))
    )

    def sum_at_lag(column: str, lag_months: int) -> Column:
        return total(F.when(F.col("ago") == lag_months, F.col(column)))

    # Emit each row twice: for its own month, and as the prior-month value for the next month.
    comparison = (
        segments.withColumn("ago", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month_start", "ago").alias("month_start"), *segment_keys)
        .agg(
            sum_at_lag("pv_share", 0).alias("pv_share"),
            sum_at_lag("ctr", 0).alias("ctr"),
            sum_at_lag("pv_share", 1).alias("old_share"),
            sum_at_lag("ctr", 1).alias("old_ctr"),
        )
    )
    share = F.col("pv_share")
    old_share = F.col("old_share")
    old_ctr = F.col("old_ctr")
    has_both_months = (F.max(share).over(month_window) > 0) & (
        F.max(old_share).over(month_window) > 0
    )
    return (
        comparison.withColumn("both_months", has_both_months)
        .where("both_months")
        .select(
            "month_start",
            *segment_keys,
            "pv_share",
            "ctr",
            ((share - old_share) * old_ctr).alias("mix_effect"),
            ((F.col("ctr") - old_ctr) * share).alias("rate_effect"),
        )
    )


def deals_event_lift(
    spark: SparkSession,
    data_dir: str,
    first_date: date = defaults.DEALS_FIRST_DAY,
    last_date: date = defaults.DEALS_LAST_DAY,
) -> DataFrame:
    """Compare a deals event's traffic with a trailing same-weekday baseline and the prior year."""
    event_period = Period(first_date, last_date)
    recent_period = Period(first_date - timedelta(weeks=BASELINE_WEEKS), last_date)
    year_offset = timedelta(DAYS_IN_52_WEEKS)
    prior_year_period = Period(first_date - year_offset, last_date - year_offset)
    daily_traffic = (
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(recent_period.contains("date") | prior_year_period.contains("date"))
        .where(all_not_null("pageview_id", "session_channel_2"))
        .groupBy("date", "session_channel_2")
        .agg(
            F.count_distinct("pageview_id").alias("num_pv"),
            F.count_distinct("user_id").alias("readers"),
        )
    )
    partition_keys = ["session_channel_2", "weekday"]

    def compute_baseline(column: str) -> Column:
        baseline_window = trailing_days_window(
            partition_keys, "date", 7 * BASELINE_WEEKS, 7
        )
        return F.zeroifnull(F.sum(column).over(baseline_window)) / BASELINE_WEEKS

    prior_year_pv = lag_by_days("num_pv", partition_keys, "date", DAYS_IN_52_WEEKS)
    return (
        daily_traffic.withColumn("weekday", F.dayofweek("date"))
        .select(
            *daily_traffic.columns,
            compute_baseline("num_pv").alias("baseline_pv"),
            compute_baseline("readers").alias("baseline_readers"),
            (safe_divide("num_pv", compute_baseline("num_pv")) - 1).alias("pv_lift"),
            F.zeroifnull(prior_year_pv).alias("prior_year_pv"),
        )
        .where(event_period.contains("date"))
    )
