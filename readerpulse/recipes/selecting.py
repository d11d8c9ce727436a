"""Recipes for selecting rows and columns: date ranges, predicates, projections and sorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.periods import Period, follows_complete_week
from readerpulse.functions.traffic import is_site_event
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def pageviews_between(
    spark: SparkSession,
    data_dir: str,
    first_date: date = defaults.DEALS_FIRST_DAY,
    last_date: date = defaults.DEALS_LAST_DAY,
) -> DataFrame:
    """Return the pageviews in a date range."""
    return Inputs(spark, data_dir).read(
        schemas.PAGEVIEWS, Period(first_date, last_date)
    )


def recently_ingested_entitlements(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the entitlements ingested within a weekly run's lookback window."""
    return Inputs(spark, data_dir).read(schemas.ENTITLEMENTS, Period.before(run_date))


def last_month_earnings(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the earnings rows for the month before ``run_date``, as used by the scorecard."""
    return Inputs(spark, data_dir).read(
        schemas.PAGE_EARNINGS, Period.month_before(run_date)
    )


def recent_reader_activity(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return reader activity for the 91 days before ``run_date``."""
    return Inputs(spark, data_dir).read(
        schemas.READER_ACTIVITY, Period.before(run_date)
    )


def reportable_user_types(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return user type rows before ``run_date``, or no rows if the last week is partial."""
    user_types = Inputs(spark, data_dir).read(schemas.USER_TYPES)
    return user_types.where(
        (F.col("date") < run_date) & F.lit(follows_complete_week(run_date))
    )


def page_clicks_of_year(
    spark: SparkSession, data_dir: str, year: int = defaults.RUN_DATE.year
) -> DataFrame:
    """Return the click-through rows for one reporting year."""
    year_period = Period(date(year, 1, 1), date(year, 12, 31))
    return Inputs(spark, data_dir).read(schemas.PAGE_CTR, year_period)


def implausible_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search and direct traffic rows for content pages where clicks exceed pageviews."""
    page_ctr = Inputs(spark, data_dir).read(schemas.PAGE_CTR)
    return page_ctr.where(
        all_not_null("ga_id")
        & F.col("session_channel_1").isin("Search", "Direct")
        & (F.col("content_type_1") != "Site Navigation")
        & (F.col("num_pclicks") > F.col("num_pv"))
    )


def site_app_events(
    spark: SparkSession, data_dir: str, pattern: str = vocabulary.SITE_APP_PATTERN
) -> DataFrame:
    """Return events whose source app matches ``pattern`` (by default, the site's own apps)."""
    events = Inputs(spark, data_dir).read(schemas.PAGE_EVENTS)
    return events.where(is_site_event(pattern)).select("event_id", "_pt", "source_app")


def event_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events without their nested columns, for tools that need a flat schema."""
    return Inputs(spark, data_dir).read(schemas.PAGE_EVENTS).drop("url", "interactions")


def reader_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reader activity, removing identical rows from repeat visits on the same day."""
    return Inputs(spark, data_dir).read(schemas.READER_ACTIVITY).distinct()


def page_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's click-through rate, labelled as actuals for a union with forecast rows."""
    page_ctr = Inputs(spark, data_dir).read(schemas.PAGE_CTR)
    derived_cols = {
        "ctr": safe_divide("num_pclicks", "num_pv"),
        "metric_type": F.lit("actuals"),
    }
    return page_ctr.withColumnRenamed("session_channel_1", "channel").withColumns(
        derived_cols
    )


def sorted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog sorted by page type and ID, with nulls first."""
    return (
        Inputs(spark, data_dir).read(schemas.PAGE_CATALOG).orderBy("page_type", "ga_id")
    )
