"""Recipes for row-level derived columns: dates, keys, rates, nested fields and labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions import dates
from readerpulse.functions.columns import safe_divide
from readerpulse.functions.periods import LOOKBACK_DAYS, Period, yesterday
from readerpulse.functions.rules import includes_product, id_prefix, landing_channel
from readerpulse.functions.traffic import element_names, concat_session_key
from readerpulse.operators.content import with_content_leaf, with_content_parents
from readerpulse.operators.subscribers import tier_column
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def pageview_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the week-ending Sunday for each pageview."""
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    return pageviews.select(
        "pageview_id", "date", dates.week_end("date").alias("week_end")
    )


def earnings_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month start date to each earnings row."""
    earnings = Inputs(spark, data_dir).read(schemas.PAGE_EARNINGS)
    return earnings.withColumn("month_start", dates.month_start("date"))


def pageview_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pageview's last date in the lookback window and its month close date."""
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    return pageviews.select(
        "pageview_id",
        "date",
        F.date_add("date", LOOKBACK_DAYS).alias("in_lookback_until"),
        F.add_months(dates.month_start("date"), 1).alias("month_closes_on"),
    )


def pageview_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day of week (Sunday = 1) for each pageview."""
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    weekday = F.dayofweek("date").cast("long").alias("weekday")
    return pageviews.select("pageview_id", *dates.year_and_month("date"), weekday)


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's collector and device timestamps to dates."""
    events = Inputs(spark, data_dir).read(schemas.PAGE_EVENTS)
    return events.select(
        "event_id",
        F.to_date("_pt").alias("date"),
        F.to_date("event_time").alias("device_date"),
    )


def activity_ages(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Add each activity row's age in days and recency flags, relative to ``run_date``."""
    recency_cols = {
        "days_ago": F.datediff(F.lit(run_date), "date").cast("long"),
        "was_yesterday": F.col("date") == yesterday(run_date),
        "in_lookback": Period.before(run_date).contains("date"),
    }
    return (
        Inputs(spark, data_dir).read(schemas.READER_ACTIVITY).withColumns(recency_cols)
    )


def pageview_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pageview's session key, as used by the scorecard to count sessions."""
    session_key = concat_session_key("user_id", "session_index").alias("session_key")
    return (
        Inputs(spark, data_dir)
        .read(schemas.PAGEVIEWS)
        .select("pageview_id", session_key)
    )


def page_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alphabetic prefix of each page ID in the catalog."""
    catalog = Inputs(spark, data_dir).read(schemas.PAGE_CATALOG)
    return catalog.select("ga_id", id_prefix("ga_id").alias("cms_id"))


def daily_page_epc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add earnings per click to each earnings row, or null if no clicks were reported."""
    earnings = Inputs(spark, data_dir).read(schemas.PAGE_EARNINGS)
    return earnings.withColumn(
        "epc", safe_divide("affiliate_earnings", "product_clicks")
    )


def clicks_against_target(
    spark: SparkSession, data_dir: str, rate: float = 0.25
) -> DataFrame:
    """Compare each row's clicks with the clicks expected at a target click-through rate."""
    expected_clicks = F.col("num_pv") * rate
    surplus_cols = {
        "surplus_clicks": F.col("num_pclicks") - expected_clicks,
        "relative_surplus": safe_divide("num_pclicks", expected_clicks) - 1,
    }
    return Inputs(spark, data_dir).read(schemas.PAGE_CTR).withColumns(surplus_cols)


def event_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's URL and first interaction element, reading only those nested fields."""
    events = Inputs(spark, data_dir).read(schemas.PAGE_EVENTS)
    first_element = F.get(element_names(), 0).alias("first_element")
    return events.select("event_id", F.col("url.raw").alias("raw_url"), first_element)


def subscription_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tiers of each subscription that includes the product."""
    entitlements = Inputs(spark, data_dir).read(schemas.ENTITLEMENTS)
    product_entitlements = entitlements.where(
        includes_product("financial_entitlement_group")
    )
    return product_entitlements.select("subscription_id", tier_column()).distinct()


def catalog_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the leaf content type to each catalog row, keeping the page type it may override."""
    return with_content_leaf(Inputs(spark, data_dir).read(schemas.PAGE_CATALOG))


def catalog_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all three levels of the content type hierarchy to each catalog row."""
    return with_content_parents(catalog_leaves(spark, data_dir))


def event_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's campaign channel, treating its URL as the session's landing page."""
    campaign_channel = landing_channel("url.raw", F.lit("No Campaign")).alias(
        "campaign_channel"
    )
    return (
        Inputs(spark, data_dir)
        .read(schemas.PAGE_EVENTS)
        .select("event_id", campaign_channel)
    )
