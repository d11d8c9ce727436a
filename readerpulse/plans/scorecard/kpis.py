"""Standalone KPI reports, one per scorecard block, covering all months."""

from pyspark.sql import DataFrame, SparkSession

from readerpulse.plans.scorecard import blocks
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def kpi_search_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly product click-through rate for search traffic on review pages."""
    return blocks.build_search_ctr_block(
        Inputs(spark, data_dir).read(schemas.PAGE_CTR)
    ).report()


def kpi_total_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly product click-through rate across all pageviews."""
    return blocks.build_ctr_block(
        Inputs(spark, data_dir).read(schemas.PAGE_CTR)
    ).report()


def kpi_monthly_wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly active users (WAU) per fiscal month and year to date."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    return blocks.build_weekly_users_block(
        inputs.read(schemas.PAGEVIEWS), calendar
    ).report()


def kpi_logged_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly logged-in and anonymous users per fiscal month."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    return blocks.build_logged_in_users_block(
        inputs.read(schemas.READER_ACTIVITY), calendar
    ).report()


def kpi_affiliate_epc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly affiliate revenue and earnings per click (EPC)."""
    return blocks.build_affiliate_revenue_block(
        Inputs(spark, data_dir).read(schemas.PAGE_EARNINGS)
    ).report()


def kpi_net_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product's net subscriber adds within each month."""
    return blocks.build_net_adds_block(
        Inputs(spark, data_dir).read(schemas.SUBSCRIBER_SNAPSHOTS)
    ).report()


def kpi_engagement(
    spark: SparkSession, data_dir: str, paired_sessions: bool = False
) -> DataFrame:
    """Compute monthly readers, pageviews, sessions, sessions per reader and pages per session."""
    pageviews = Inputs(spark, data_dir).read(schemas.PAGEVIEWS)
    return blocks.build_engagement_block(pageviews, paired_sessions).report()
