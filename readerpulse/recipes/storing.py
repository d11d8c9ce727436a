"""Recipes for writing tables: full overwrites, partitioned writes and incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerpulse import defaults
from readerpulse.functions.periods import Period, last_complete_week
from readerpulse.recipes.deriving import earnings_months
from readerpulse.recipes.totals import count_weekly_users_by_channel, lifetime_page_ctr
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS
from readerpulse.sources.stored import WriteDistribution, StoredTable


def store_page_ctr(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or replace a table of each page's click-through rate."""
    return StoredTable(spark, target).replace(lifetime_page_ctr(spark, data_dir))


def store_earnings_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or replace a copy of the earnings table, partitioned by month."""
    return StoredTable(spark, target, "month_start").replace(
        earnings_months(spark, data_dir)
    )


def store_channel_weeks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Overwrite channel user counts for the last 13 complete weeks, keeping older partitions."""
    lookback = Period.ending_on(last_complete_week(run_date))
    user_counts = count_weekly_users_by_channel(
        Inputs(spark, data_dir).read(PAGEVIEWS, lookback)
    )
    table = StoredTable(spark, target, "week_end", WriteDistribution.SUMMARY)
    table.replace_partitions(user_counts, lookback.sundays())
    return table.read(user_counts.schema)
