"""Exact distinct reader counts over rolling windows, cumulative periods and overlapping segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null, named, safe_divide, total
from readerpulse.functions.dates import week_end, year_and_month
from readerpulse.functions.year_to_date import ytd_sum
from readerpulse.operators.joins import FISCAL_WEEK_COLUMNS, with_fiscal_period
from readerpulse.operators.segments import with_totals
from readerpulse.operators.series import fill_missing_periods
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FISCAL_CALENDAR, PAGEVIEWS, READER_ACTIVITY

ROLLING_WINDOWS = {"daily_users": 1, "users_7d": 7, "users_28d": 28}


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-day, 7-day and 28-day active users for each date.

    On any date a user is represented by their latest visit, which is valid until their next one.
    Visits are aggregated by date and validity period, and only those counts are exploded
    over the following days, which avoids replicating each user into 28 windows.
    """
    max_window_days = max(ROLLING_WINDOWS.values())
    next_visit = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    visit_counts = (
        Inputs(spark, data_dir)
        .read(READER_ACTIVITY)
        .where(all_not_null("user_id", "date"))
        .select("user_id", "date")
        .distinct()
        .withColumn(
            "holds", F.least(F.datediff(next_visit, "date"), F.lit(max_window_days))
        )
        .groupBy("date", "holds")
        .agg(F.count("*").alias("users"))
    )
    daily_counts = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("holds") - 1))
        )
        .groupBy(F.date_add("date", F.col("age")).alias("date"))
        .agg(
            *(
                total(F.when(F.col("age") < window_days, F.col("users"))).alias(name)
                for name, window_days in ROLLING_WINDOWS.items()
            )
        )
    )
    filled_counts = fill_missing_periods(daily_counts, "date", "daily_users")
    return filled_counts.withColumn(
        "stickiness", safe_divide("daily_users", "users_28d")
    )


def ytd_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-to-date distinct readers per channel and month.

    Each reader is counted in their first active month of the year for a channel, so the counts
    are additive across months, unlike the scorecard's monthly reader counts.
    """
    reader_months = (
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(all_not_null("user_id", "date"))
        .select(
            "user_id",
            F.col("session_channel_2").alias("channel"),
            *year_and_month("date"),
        )
        .transform(with_totals, {"channel": vocabulary.ALL_CHANNELS})
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("channel", "year", "user_id"))
    return (
        reader_months.withColumn("first_time", F.col("month") == first_month)
        .groupBy("channel", "year", "month")
        .agg(
            F.count("*").alias("readers"),
            F.count_if("first_time").alias("first_time_readers"),
        )
        .withColumn("ytd_readers", ytd_sum("first_time_readers", "channel"))
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly audience overlap and Jaccard similarity of channel pairs.

    Users are first aggregated by their set of channels, so only the few distinct sets are
    exploded into channel pairs.
    """
    channel_sets = (
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(all_not_null("user_id", "date", "session_channel_2"))
        .groupBy(week_end("date").alias("week_end"), "user_id")
        .agg(F.sort_array(F.collect_set("session_channel_2")).alias("channels"))
        .groupBy("week_end", "channels")
        .agg(F.count("*").alias("users"))
    )
    channels_from_position = F.slice(
        "channels", F.col("position") + 1, F.array_size("channels")
    )
    overlaps = (
        channel_sets.select(
            "*", F.posexplode("channels").alias("position", "channel_a")
        )
        .withColumn("channel_b", F.explode(channels_from_position))
        .groupBy("week_end", "channel_a", "channel_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    # A channel's largest overlap is with itself, which equals its audience size.
    audience_sizes = {
        f"users_{side}": F.max("shared_users").over(
            Window.partitionBy("week_end", channel)
        )
        for side, channel in [("a", "channel_a"), ("b", "channel_b")]
    }
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return (
        overlaps.withColumns(audience_sizes)
        .where(F.col("channel_a") < F.col("channel_b"))
        .select("week_end", "channel_a", "channel_b", *audience_sizes, "shared_users")
        .withColumn("jaccard", safe_divide("shared_users", union_size))
    )


def fiscal_weekly_login_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per fiscal week by login state, including overlaps and unknowns."""
    inputs = Inputs(spark, data_dir)
    is_anonymous = F.col("reader_type") == vocabulary.ANONYMOUS
    metrics = {
        "active_users": F.count("*"),
        "num_anon": F.count_if("anonymous"),
        "num_logged_in": F.count_if("logged_in"),
        "num_both": F.count_if(F.col("anonymous") & F.col("logged_in")),
        "num_untyped": F.count_if(F.isnull("anonymous")),
    }
    weekly_counts = (
        inputs.read(READER_ACTIVITY)
        .where(all_not_null("user_id", "date"))
        .groupBy(week_end("date").alias("week_end"), "user_id")
        .agg(
            F.bool_or(is_anonymous).alias("anonymous"),
            F.bool_or(~is_anonymous).alias("logged_in"),
        )
        .groupBy("week_end")
        .agg(*named(metrics))
    )
    fiscal_weeks = with_fiscal_period(
        weekly_counts, inputs.read(FISCAL_CALENDAR), "week_end"
    )
    return fiscal_weeks.select("week_end", *FISCAL_WEEK_COLUMNS, *metrics)
