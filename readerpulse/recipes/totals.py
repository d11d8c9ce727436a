"""Sums, rates and distinct counts by day, week, month and segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import month_from_parts, week_end, year_and_month
from readerpulse.functions.sketches import approx_distinct
from readerpulse.functions.traffic import concat_session_key
from readerpulse.operators.events import count_clicks, filter_site_events
from readerpulse.operators.joins import FISCAL_MONTH_COLUMNS, with_fiscal_period
from readerpulse.operators.segments import count_segment_users
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def monthly_channel_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clicks and views per month and channel. A sum is null if all its inputs are null."""
    page_ctr = (
        Inputs(spark, data_dir).read(schemas.PAGE_CTR).where(all_not_null("date"))
    )
    return page_ctr.groupBy("session_channel_1", *year_and_month("date")).agg(
        F.sum("num_pclicks").alias("num_pclicks"), F.sum("num_pv").alias("num_pv")
    )


def lifetime_page_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click-through rate as a ratio of sums, weighting days by traffic."""
    ctr = safe_divide(F.sum("num_pclicks"), F.sum("num_pv")).alias("ctr")
    return Inputs(spark, data_dir).read(schemas.PAGE_CTR).groupBy("ga_id").agg(ctr)


def weekly_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct user count per channel and week."""
    return count_weekly_users_by_channel(
        Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    )


def count_weekly_users_by_channel(pageviews: DataFrame) -> DataFrame:
    dated_pageviews = pageviews.where(all_not_null("date"))
    grouped = dated_pageviews.groupBy(
        "session_channel_2", week_end("date").alias("week_end")
    )
    return grouped.agg(F.count_distinct("user_id").alias("users"))


def estimated_weekly_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per channel and week without shuffling user IDs."""
    pageviews = (
        Inputs(spark, data_dir).read(schemas.PAGEVIEWS).where(all_not_null("date"))
    )
    grouped = pageviews.groupBy("session_channel_2", week_end("date").alias("week_end"))
    return grouped.agg(approx_distinct("user_id").alias("users"))


def daily_readers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct readers per day, with one column per reader type."""
    count_exprs = [
        F.count_distinct(F.when(F.col("reader_type") == name, F.col("user_id"))).alias(
            name
        )
        for name in vocabulary.READER_TYPES
    ]
    return (
        Inputs(spark, data_dir)
        .read(schemas.READER_ACTIVITY)
        .groupBy("date")
        .agg(*count_exprs)
    )


def channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per channel using the scorecard's session key."""
    sessions = F.count_distinct(concat_session_key("user_id", "session_index")).alias(
        "sessions"
    )
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    return pageviews.groupBy("session_channel_2").agg(sessions)


def daily_pages_per_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio of distinct pageviews to distinct readers."""
    pages_per_reader = safe_divide(
        F.count_distinct("pageview_id"), F.count_distinct("user_id")
    )
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    return pageviews.groupBy("date").agg(pages_per_reader.alias("pages_per_reader"))


def weekly_pages_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pages with traffic per week, by content type and channel, with totals."""
    total_labels = {
        "content_type_1": "All Content",
        "session_channel_1": vocabulary.ALL_CHANNELS,
    }
    page_ctr = Inputs(spark, data_dir).read(schemas.PAGE_CTR)
    weekly_df = page_ctr.withColumn("week_end", week_end("date"))
    counts = count_segment_users(
        weekly_df, ["week_end"], total_labels, exact=True, ids="ga_id"
    )
    return counts.withColumnRenamed("users", "pages")


def daily_page_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product clicks nested in the events, per day and page."""
    events = filter_site_events(Inputs(spark, data_dir).read(schemas.PAGE_EVENTS))
    return count_clicks(events, "date", "ga_id", copies=False)


def fiscal_month_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pageview rows per fiscal month, keyed by day 1 of the same-named calendar month."""
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.read(schemas.PAGEVIEWS)
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    fiscal_df = with_fiscal_period(pageviews, calendar, "date", FISCAL_MONTH_COLUMNS)
    grouped = fiscal_df.groupBy(
        month_from_parts(*FISCAL_MONTH_COLUMNS).alias("month_year")
    )
    return grouped.agg(F.count("*").alias("pageview_rows"))
