"""Streaming affiliate revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import MONEY_TYPE, safe_divide, total
from readerpulse.functions.dates import week_end
from readerpulse.operators.joins import FISCAL_MONTH_COLUMNS, with_fiscal_period
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FISCAL_CALENDAR, PAGE_EARNINGS
from readerpulse.sources.stored import StoredTable
from readerpulse.streaming.runner import write_complete_snapshots

FISCAL_EARNINGS_SCHEMA = f"""
    fiscal_year bigint, fiscal_month bigint, aff_revenue {MONEY_TYPE}, product_clicks bigint, epc double
"""


def stream_fiscal_earnings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain running revenue per fiscal month as merchants report earnings and refunds.

    State is keyed by week and joined to the fiscal calendar only on output. Weeks missing from
    the calendar appear under a null month until the calendar is extended to cover them.
    """
    inputs = Inputs(spark, data_dir)
    calendar = inputs.read(FISCAL_CALENDAR)
    weekly_totals = (
        inputs.stream(PAGE_EARNINGS, files_per_batch)
        .groupBy(week_end("date").alias("week_end"))
        .agg(
            total("affiliate_earnings").alias("earnings"),
            total("product_clicks").alias("clicks"),
        )
    )

    def aggregate_by_fiscal_month(totals: DataFrame) -> DataFrame:
        return (
            with_fiscal_period(totals, calendar, "week_end", FISCAL_MONTH_COLUMNS)
            .groupBy(*FISCAL_MONTH_COLUMNS)
            .agg(
                F.sum("earnings").cast(MONEY_TYPE).alias("aff_revenue"),
                F.sum("clicks").alias("product_clicks"),
            )
            .withColumn("epc", safe_divide("aff_revenue", "product_clicks"))
        )

    table = StoredTable(spark, target)
    write_complete_snapshots(
        weekly_totals, table, poll_seconds, aggregate_by_fiscal_month
    )
    return table.read(FISCAL_EARNINGS_SCHEMA)
