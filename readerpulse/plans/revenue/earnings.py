"""Affiliate earnings by page, content type and channel.

Earnings are pre-aggregated per page before any join, so high-revenue pages do not cause
shuffle skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import MONEY_TYPE, all_not_null, safe_divide, total
from readerpulse.functions.dates import month_start, week_end
from readerpulse.operators.content import (
    build_page_type_lookup,
    with_content_leaf,
    with_content_parents,
)
from readerpulse.operators.series import history_weeks_window
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CATALOG, PAGE_CTR, PAGE_EARNINGS
from readerpulse.sources.workspace import materialize

PAGE_MONTH_KEY = ["ga_id", "month_start"]
CONTENT_LEVELS = ["content_type_1", "content_type_2", "content_type_3"]
UNALLOCATED = "Unallocated"


def aggregate_monthly_page_earnings(page_earnings: DataFrame) -> DataFrame:
    """Return total ``aff_revenue`` and ``product_clicks`` per page and month, with nulls as zero."""
    return (
        page_earnings.where(all_not_null("date"))
        .groupBy("ga_id", month_start("date").alias("month_start"))
        .agg(
            total("affiliate_earnings").cast(MONEY_TYPE).alias("aff_revenue"),
            total("product_clicks").alias("product_clicks"),
        )
    )


def content_type_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly earnings by content type, with subtotals at every hierarchy level.

    ``depth`` is the number of levels a row is grouped by; depth 0 is the monthly total.
    """
    inputs = Inputs(spark, data_dir)
    leaf_lookup = with_content_leaf(build_page_type_lookup(inputs.read(PAGE_CATALOG)))
    pages = aggregate_monthly_page_earnings(inputs.read(PAGE_EARNINGS)).join(
        leaf_lookup, "ga_id", "left"
    )
    grouping_sets = [
        ["month_start", *CONTENT_LEVELS[:depth]]
        for depth in range(len(CONTENT_LEVELS) + 1)
    ]
    return (
        with_content_parents(pages)
        .groupingSets(grouping_sets, "month_start", *CONTENT_LEVELS)
        .agg(
            sum(1 - F.grouping(level) for level in CONTENT_LEVELS).alias("depth"),
            F.sum("aff_revenue").cast(MONEY_TYPE).alias("aff_revenue"),
            F.sum("product_clicks").alias("product_clicks"),
        )
        .select(
            "month_start", "depth", *CONTENT_LEVELS, "aff_revenue", "product_clicks"
        )
        .withColumn("epc", safe_divide("aff_revenue", "product_clicks"))
    )


def _rank_selected_pages(selected_keys: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the monthly revenue rank (``place``) of a few ``selected_keys`` among all ``pages``.

    A page's rank is the number of pages that rank at least as high. Counting them takes one
    scan, whereas ``row_number`` would sort the whole month in a single task.
    """
    selected_pages = pages.join(F.broadcast(selected_keys), PAGE_MONTH_KEY, "left_semi")
    peer_pages = pages.select(
        "month_start",
        F.col("ga_id").alias("rival"),
        F.col("aff_revenue").alias("rival_revenue"),
    )
    revenue = F.col("aff_revenue")
    peer_revenue = F.col("rival_revenue")
    tie_breaker = (peer_revenue == revenue) & (F.col("rival") <= F.col("ga_id"))
    return (
        peer_pages.join(F.broadcast(selected_pages), "month_start")
        .where((peer_revenue > revenue) | tie_breaker)
        .groupBy(*PAGE_MONTH_KEY)
        .agg(F.count("*").alias("place"))
    )


def top_earning_pages(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return each month's top pages by revenue, with their rank in the previous month.

    The top-N limit is applied per task before the shuffle, and each broadcast DataFrame has at
    most ``places`` rows per month.
    """
    earnings = Inputs(spark, data_dir).read(PAGE_EARNINGS)
    valid_earnings = earnings.where(all_not_null("ga_id", "affiliate_earnings"))
    pages = materialize(
        aggregate_monthly_page_earnings(valid_earnings).drop("product_clicks")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("aff_revenue"), "ga_id"
    )
    top_pages = pages.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= places
    )
    monthly_totals = pages.groupBy("month_start").agg(
        F.sum("aff_revenue").alias("month_revenue")
    )

    previous_month_keys = top_pages.select(
        "ga_id", F.add_months("month_start", -1).alias("month_start")
    )
    previous_ranks = _rank_selected_pages(previous_month_keys, pages).select(
        "ga_id",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("place").alias("previous_place"),
    )
    return (
        top_pages.join(F.broadcast(monthly_totals), "month_start")
        .join(F.broadcast(previous_ranks), PAGE_MONTH_KEY, "left")
        .select(
            "month_start",
            F.col("place").cast("long"),
            "ga_id",
            "aff_revenue",
            safe_divide("aff_revenue", "month_revenue").alias("revenue_share"),
            "previous_place",
        )
    )


def channel_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each page's monthly revenue to channels in proportion to their product clicks.

    Earnings with no page ID or no clicks are reported as ``Unallocated``, so allocations sum to
    the monthly total.
    """
    inputs = Inputs(spark, data_dir)
    valid_earnings = inputs.read(PAGE_EARNINGS).where(
        all_not_null("affiliate_earnings")
    )
    click_shares = (
        inputs.read(PAGE_CTR)
        .where(
            all_not_null("ga_id", "date", "session_channel_1")
            & (F.col("num_pclicks") > 0)
        )
        .groupBy("ga_id", month_start("date").alias("month_start"), "session_channel_1")
        .agg(F.sum("num_pclicks").alias("clicks"))
        .select(
            *PAGE_MONTH_KEY,
            F.col("session_channel_1").alias("channel"),
            safe_divide(
                "clicks", F.sum("clicks").over(Window.partitionBy(*PAGE_MONTH_KEY))
            ).alias("share"),
        )
    )
    return (
        aggregate_monthly_page_earnings(valid_earnings)
        .join(click_shares, PAGE_MONTH_KEY, "left")
        .fillna({"channel": UNALLOCATED, "share": 1.0})
        .groupBy("month_start", "channel")
        .agg(
            F.sum(F.col("aff_revenue") * F.col("share")).alias("aff_revenue"),
            F.count("ga_id").alias("page_count"),
        )
    )


def page_earnings_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's weekly earnings with its rolling 13-calendar-week band, for all weeks."""
    history_window = history_weeks_window(["ga_id"], "week_end")
    weekly_earnings = (
        Inputs(spark, data_dir)
        .read(PAGE_EARNINGS)
        .where(all_not_null("ga_id", "date", "affiliate_earnings"))
        .groupBy("ga_id", week_end("date").alias("week_end"))
        .agg(
            F.sum((F.col("affiliate_earnings") * 100).cast("long")).alias(
                "earnings_cents"
            )
        )
        .select(
            "*",
            F.count("*").over(history_window).alias("history_weeks"),
            quartiles("earnings_cents").over(history_window).alias("quartiles"),
        )
    )
    band = Band.of("quartiles")
    band_columns = {
        "floor_cents": band.floor,
        "ceiling_cents": band.ceiling,
        "movement": band.movement("earnings_cents"),
    }
    return weekly_earnings.withColumns(band_columns).drop("quartiles")
