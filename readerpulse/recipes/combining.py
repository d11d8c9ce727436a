"""Recipes for joining tables, exploding arrays and building unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.periods import Period
from readerpulse.operators.events import (
    count_clicks,
    flat_interactions,
    filter_site_events,
)
from readerpulse.operators.joins import join_lookup, union_by_name, with_fiscal_period
from readerpulse.operators.subscribers import (
    PAGEVIEW_KEY,
    get_subscriber_pageviews,
    tier_column,
)
from readerpulse.plans.scorecard import blocks
from readerpulse.plans.scorecard.metrics import compute_monthly_metrics
from readerpulse.plans.scorecard.reports import build_scenario_rows, scorecard
from readerpulse.plans.weekly.active_users import join_user_types_to_channels
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def statuses_with_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deduplicated user type rows to their pageview's week and channel."""
    inputs = Inputs(spark, data_dir)
    user_types = inputs.read(schemas.USER_TYPES)
    pageviews = inputs.read(schemas.PAGEVIEWS)
    return join_user_types_to_channels(user_types, pageviews, own_dates=False)


def entitled_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct subscriber pageviews, with one row per entitlement tier."""
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.read(schemas.PAGEVIEWS)
    entitlements = inputs.read(schemas.ENTITLEMENTS)
    return get_subscriber_pageviews(pageviews, entitlements, tier_column())


def fiscal_page_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fiscal year, month and week to each earnings row."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    return with_fiscal_period(inputs.read(schemas.PAGE_EARNINGS), calendar, "date")


def pageviews_with_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pre-aggregated product click counts to each pageview row."""
    inputs = Inputs(spark, data_dir)
    events = filter_site_events(inputs.read(schemas.PAGE_EVENTS))
    pageviews = inputs.read(schemas.PAGEVIEWS).select(*PAGEVIEW_KEY, "user_id")
    return join_lookup(
        pageviews, count_clicks(events, "pageview_id", copies=True), "pageview_id"
    )


def event_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode events into one row per interaction."""
    return flat_interactions(
        Inputs(spark, data_dir).read(schemas.PAGE_EVENTS), "event_id"
    )


def commerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the scorecard's click and revenue blocks without scanning the pageviews table."""
    inputs = Inputs(spark, data_dir)
    page_ctr = inputs.read(schemas.PAGE_CTR)
    earnings = inputs.read(schemas.PAGE_EARNINGS)
    other_blocks = [
        blocks.build_ctr_block(page_ctr),
        blocks.build_affiliate_revenue_block(earnings),
    ]
    return blocks.combine_blocks(
        [blocks.build_search_ctr_block(page_ctr), *other_blocks]
    )


def user_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``user_id`` and ``date`` from the three tables with user IDs, tagged by source."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        inputs.read(table).select(F.lit(table.name).alias("seen_in"), "user_id", "date")
        for table in (schemas.PAGEVIEWS, schemas.USER_TYPES, schemas.READER_ACTIVITY)
    )


def prior_year_metrics(
    spark: SparkSession, data_dir: str, year: int = defaults.RUN_DATE.year
) -> DataFrame:
    """Return prior-year metrics, shifted forward to align with the months of ``year``."""
    metrics = compute_monthly_metrics(
        Inputs(spark, data_dir), Period.fiscal_years(year - 1, year - 1)
    )
    return build_scenario_rows(metrics.where(F.col("year") == year - 1), year)


def full_year_scorecard(
    spark: SparkSession, data_dir: str, year: int = defaults.RUN_DATE.year
) -> DataFrame:
    """Union all scenarios for a completed year, including December, which monthly runs omit."""
    inputs = Inputs(spark, data_dir)
    metrics = compute_monthly_metrics(inputs, Period.fiscal_years(year - 1, year))
    return scorecard(metrics, inputs.read(schemas.FORECAST), year)
