"""Trend metrics: period-over-period change, trailing history, quartile bands and year to date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import week_end, year_and_month
from readerpulse.functions.periods import Period, yesterday
from readerpulse.functions.year_to_date import ytd_mean, ytd_ratio, ytd_sum
from readerpulse.operators import series
from readerpulse.operators.sessions import with_first_touch
from readerpulse.recipes.totals import (
    count_weekly_users_by_channel,
    monthly_channel_clicks,
    weekly_channel_users,
)
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.stored import collect_distinct_dates

CHANNEL_KEY = ["session_channel_2"]


def weekly_channel_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users per channel with the change from that channel's previous week."""
    weekly_df = weekly_channel_users(spark, data_dir)
    return series.with_period_change(weekly_df, CHANNEL_KEY, "week_end", "users")


def latest_channel_change(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each channel's change in users for the week ending the day before ``run_date``.

    Each channel's previous week is found from the channel and date columns alone, so distinct
    users are counted only for the weeks being compared.
    """
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    end_date = yesterday(run_date)
    prior_by_channel = pageviews.where(
        F.col("date") <= end_date - timedelta(7)
    ).groupBy(*CHANNEL_KEY)
    week_ends = [
        *collect_distinct_dates(
            prior_by_channel.agg(week_end(F.max("date")).alias("week")), "week"
        ),
        end_date,
    ]
    in_range_df = pageviews.where(
        Period(week_ends[0] - timedelta(6), end_date).contains("date")
    )
    counts = count_weekly_users_by_channel(
        in_range_df.where(week_end("date").isin(week_ends))
    )
    changes = series.with_period_change(counts, CHANNEL_KEY, "week_end", "users")
    return changes.where(F.col("week_end") == end_date)


def numbered_channel_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each channel's weeks and add the row number where each week's history starts."""
    return series.with_row_bounds(
        weekly_channel_users(spark, data_dir), CHANNEL_KEY, "week_end"
    )


def weekly_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each channel's week with itself and the 12 preceding weeks for charting."""
    history_columns = [
        F.col("week_end").alias("past_week_end"),
        F.col("users").alias("past_users"),
    ]
    weekly_df = weekly_channel_users(spark, data_dir)
    return series.with_trailing_history(
        weekly_df, CHANNEL_KEY, "week_end", history_columns
    )


def weekly_channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling quartiles of each channel's weekly users over 13 calendar weeks."""
    history_window = series.history_weeks_window(CHANNEL_KEY, "week_end")
    band = Band.of(quartiles("users").over(history_window))
    weekly_df = weekly_channel_users(spark, data_dir)
    return weekly_df.withColumns(
        {"floor_users": band.floor, "ceiling_users": band.ceiling}
    )


def weekly_channel_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interquartile range (IQR) and outlier fences per channel and week."""
    band = Band(F.col("floor_users"), F.col("ceiling_users"))
    fences = {
        "iqr": band.width,
        "lower_fence": band.lower_fence,
        "upper_fence": band.upper_fence,
    }
    return weekly_channel_quartiles(spark, data_dir).withColumns(fences)


def weekly_channel_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each channel's weekly user count as normal, outside the IQR or an outlier."""
    band = Band(F.col("floor_users"), F.col("ceiling_users"))
    return weekly_channel_quartiles(spark, data_dir).withColumn(
        "movement", band.movement("users")
    )


def weeks_beside_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users per channel with the mean over weeks ending in the same month."""
    weekly_df = weekly_channel_users(spark, data_dir).select(
        "*", *year_and_month("week_end")
    )
    month_window = Window.partitionBy(*CHANNEL_KEY, "year", "month")
    return weekly_df.withColumn("month_mean", F.avg("users").over(month_window))


def weeks_beside_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users per channel with the year-to-date weekly mean as of month end."""
    weekly_df = weekly_channel_users(spark, data_dir).select(
        "*", *year_and_month("week_end")
    )
    return weekly_df.withColumn("ytd_mean", ytd_mean("users", *CHANNEL_KEY))


def ytd_channel_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's running total of clicks, resetting every January."""
    ytd_clicks = ytd_sum("num_pclicks", "session_channel_1")
    return monthly_channel_clicks(spark, data_dir).withColumn("ytd_pclicks", ytd_clicks)


def ytd_channel_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's year-to-date click-through rate."""
    ytd_ctr = ytd_ratio("num_pclicks", "num_pv", "session_channel_1")
    return monthly_channel_clicks(spark, data_dir).withColumn("ytd_ctr", ytd_ctr)


def ytd_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's year-to-date mean of monthly views."""
    ytd_mean_views = ytd_mean("num_pv", "session_channel_1")
    return monthly_channel_clicks(spark, data_dir).withColumn(
        "ytd_mean_pv", ytd_mean_views
    )


def weekly_account_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account totals per entitlement on each week's first and last snapshot dates."""
    opening = F.min_by("level", "snapshot_date")
    closing = F.max_by("level", "snapshot_date")
    return (
        Inputs(spark, data_dir)
        .read(schemas.SUBSCRIBER_SNAPSHOTS)
        .where(all_not_null("snapshot_date", "subscriber_accounts"))
        .groupBy("financial_entitlement", "snapshot_date")
        .agg(F.sum("subscriber_accounts").alias("level"))
        .groupBy("financial_entitlement", week_end("snapshot_date").alias("week_end"))
        .agg(opening.alias("opening"), closing.alias("closing"))
        .withColumn("change", F.col("closing") - F.col("opening"))
    )


def pageview_session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the session's entry pageview and first-touch channel to each pageview row."""
    session_keys = ["user_id", "session_index"]
    order_by = [
        "date",
        "agent_day_session_pageview_index",
        "pageview_id",
        "session_channel_3",
    ]
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    entry_aliases = {
        "pageview_id": "entry_pageview",
        "session_channel_3": "entry_channel",
    }
    first_touch_df = with_first_touch(pageviews, session_keys, order_by, entry_aliases)
    return first_touch_df.select("pageview_id", *session_keys, *entry_aliases.values())
