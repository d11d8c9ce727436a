"""The seven metric blocks that produce the scorecard's 13 metrics.

Each block aggregates its facts by ``year`` and ``month``, and defines the monthly metrics and
their ``ytd_`` counterparts as expressions over those aggregates. The year-to-date aggregation
varies by metric.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null, named, safe_divide
from readerpulse.functions.dates import year_and_month
from readerpulse.functions.traffic import concat_session_key
from readerpulse.functions.year_to_date import ytd_mean, ytd_ratio, ytd_sum
from readerpulse.operators.joins import (
    FISCAL_WEEK_COLUMNS,
    union_by_name,
    with_fiscal_period,
)

MONTH_KEY = ["year", "month"]


@dataclass(frozen=True)
class MetricBlock:
    """Aggregates with one row per month (``sums``) and expressions over them (``metrics``)."""

    sums: DataFrame
    metrics: dict[str, Column]

    def report(self) -> DataFrame:
        return self.sums.select(*MONTH_KEY, *named(self.metrics))


def combine_blocks(
    blocks: Sequence[MetricBlock], all_months: bool = False
) -> DataFrame:
    """Combine the blocks' metrics into one row per month, with nulls where a block has no data.

    Only the first block's months are kept unless ``all_months`` is set. Unioning the aggregates
    avoids joining the blocks' reports and lets them share one year-to-date window.
    """
    flagged_dfs = [
        block.sums.withColumn(f"has_{n}", F.lit(True)) for n, block in enumerate(blocks)
    ]
    unioned_df = union_by_name(flagged_dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in MONTH_KEY
    ]
    metrics = {
        name: F.when(F.col(f"has_{n}"), metric)
        for n, block in enumerate(blocks)
        for name, metric in block.metrics.items()
    }
    monthly_df = (
        unioned_df.groupBy(*MONTH_KEY)
        .agg(*agg_exprs)
        .select(*MONTH_KEY, *named(metrics), "has_0")
    )
    return monthly_df.where(F.col("has_0") | all_months).drop("has_0")


def _group_by_month(facts: DataFrame, date_col: str = "date") -> GroupedData:
    return facts.where(all_not_null(date_col)).groupBy(*year_and_month(date_col))


def _group_by_fiscal_week(
    facts: DataFrame, calendar: DataFrame, *keys: str
) -> GroupedData:
    """Group by fiscal week and ``keys``. Unmatched dates share one week with null year and month."""
    dated_facts = facts.where(all_not_null("date"))
    return with_fiscal_period(dated_facts, calendar, "date").groupBy(
        *FISCAL_WEEK_COLUMNS, *keys
    )


def _group_by_fiscal_month(weekly_df: DataFrame) -> GroupedData:
    return weekly_df.groupBy(
        F.col("fiscal_year").alias("year"), F.col("fiscal_month").alias("month")
    )


def build_ctr_block(page_ctr: DataFrame) -> MetricBlock:
    """Build the block for product clicks and CTR (total clicks divided by total views)."""
    sums = _group_by_month(page_ctr).agg(
        F.sum("num_pclicks").alias("clicks"), F.sum("num_pv").alias("views")
    )
    metrics = {
        "pclicks": F.col("clicks"),
        "total_ctr": safe_divide("clicks", "views"),
        "ytd_pclicks": ytd_sum("clicks"),
        "ytd_total_ctr": ytd_ratio("clicks", "views"),
    }
    return MetricBlock(sums, metrics)


def build_search_ctr_block(
    page_ctr: DataFrame, channel: str = "Search", content_type: str = "Review"
) -> MetricBlock:
    """Build the CTR block for a single channel and content type."""
    in_segment = (F.col("session_channel_1") == channel) & (
        F.col("content_type_1") == content_type
    )
    sums = _group_by_month(page_ctr.where(in_segment)).agg(
        F.sum("num_pclicks").alias("search_clicks"),
        F.sum("num_pv").alias("search_views"),
    )
    metrics = {
        "search_review_ctr": safe_divide("search_clicks", "search_views"),
        "ytd_search_review_ctr": ytd_ratio("search_clicks", "search_views"),
    }
    return MetricBlock(sums, metrics)


def build_weekly_users_block(pageviews: DataFrame, calendar: DataFrame) -> MetricBlock:
    """Build the block for mean WAU per fiscal month. YTD averages over weeks, not months."""
    weekly_users = _group_by_fiscal_week(pageviews, calendar).agg(
        F.count_distinct("user_id").alias("users")
    )
    sums = _group_by_fiscal_month(weekly_users).agg(
        F.sum("users").alias("user_weeks"), F.count("*").alias("viewed_weeks")
    )
    metrics = {
        "wau": safe_divide("user_weeks", "viewed_weeks"),
        "ytd_wau": ytd_ratio("user_weeks", "viewed_weeks"),
    }
    return MetricBlock(sums, metrics)


def build_logged_in_users_block(
    reader_activity: DataFrame,
    calendar: DataFrame,
    anonymous_type: str = vocabulary.ANONYMOUS,
) -> MetricBlock:
    """Build the block for mean weekly logged-in and anonymous users.

    A user can count as both; a null reader type counts as neither.
    """
    has_user_id = F.col("user_id").isNotNull()
    user_weeks = _group_by_fiscal_week(reader_activity, calendar, "user_id").agg(
        F.bool_or(has_user_id & (F.col("reader_type") != anonymous_type)).alias(
            "logged_in"
        ),
        F.bool_or(has_user_id & (F.col("reader_type") == anonymous_type)).alias(
            "anonymous"
        ),
    )
    sums = _group_by_fiscal_month(user_weeks).agg(
        F.count_if("logged_in").alias("logged_in_weeks"),
        F.count_if("anonymous").alias("anonymous_weeks"),
        F.count_distinct(F.struct("fiscal_week")).alias("active_weeks"),
    )
    metrics = {
        "logged_in_users": safe_divide("logged_in_weeks", "active_weeks"),
        "anonymous_users": safe_divide("anonymous_weeks", "active_weeks"),
        "ytd_logged_in_users": ytd_ratio("logged_in_weeks", "active_weeks"),
    }
    return MetricBlock(sums, metrics)


def build_affiliate_revenue_block(page_earnings: DataFrame) -> MetricBlock:
    """Build the block for revenue and earnings per click. Decimal sums are exact to the cent."""
    sums = _group_by_month(page_earnings).agg(
        F.sum("affiliate_earnings").alias("earnings"),
        F.sum("product_clicks").alias("paid_clicks"),
    )
    metrics = {
        "aff_revenue": F.col("earnings").cast("double"),
        "epc": safe_divide("earnings", "paid_clicks"),
        "ytd_aff_revenue": ytd_sum("earnings").cast("double"),
        "ytd_epc": ytd_ratio("earnings", "paid_clicks"),
    }
    return MetricBlock(sums, metrics)


def count_accounts_by_snapshot(
    snapshots: DataFrame,
    entitlement: str = vocabulary.PRODUCT,
    subscriber_types: Sequence[str] = vocabulary.NET_ADD_SUBSCRIBER_TYPES,
) -> DataFrame:
    """Return the product's account count (``level``) per ``snapshot_date``, across all markets."""
    return (
        snapshots.where(F.col("financial_entitlement") == entitlement)
        .where(
            F.col("subscriber_type").isin(*subscriber_types)
            & all_not_null("snapshot_date")
        )
        .groupBy("snapshot_date")
        .agg(F.sum("subscriber_accounts").alias("level"))
    )


def build_net_adds_block(
    snapshots: DataFrame,
    entitlement: str = vocabulary.PRODUCT,
    subscriber_types: Sequence[str] = vocabulary.NET_ADD_SUBSCRIBER_TYPES,
) -> MetricBlock:
    """Build the block for net adds: accounts in a month's last snapshot minus those in its first.

    The change between one month's last snapshot and the next month's first counts toward neither.
    """
    daily_accounts = count_accounts_by_snapshot(
        snapshots, entitlement, subscriber_types
    )
    net_adds = F.max_by("level", "snapshot_date") - F.min_by("level", "snapshot_date")
    sums = _group_by_month(daily_accounts, "snapshot_date").agg(net_adds.alias("added"))
    return MetricBlock(
        sums, {"net_adds": F.col("added"), "ytd_net_adds": ytd_sum("added")}
    )


def build_engagement_block(
    pageviews: DataFrame, paired_sessions: bool = False
) -> MetricBlock:
    """Build the block for readers, pageviews, sessions and their ratios.

    Year-to-date readers is a monthly mean. Sessions use the scorecard's legacy concatenated key
    by default. ``paired_sessions`` uses the composite key of user ID and session index instead,
    which avoids key collisions.
    """
    composite_key = ["user_id", "session_index"]
    session_key = (
        composite_key if paired_sessions else [concat_session_key(*composite_key)]
    )
    counts = {
        "readers": F.count_distinct("user_id"),
        "pv": F.count_distinct("pageview_id"),
        "sessions": F.count_distinct(*session_key),
    }
    metrics = {name: F.col(name) for name in counts} | {
        "sessions_per_reader": safe_divide("sessions", "readers"),
        "pages_per_session": safe_divide("pv", "sessions"),
        "ytd_readers": ytd_mean("readers"),
        "ytd_pv": ytd_sum("pv"),
        "ytd_sessions": ytd_sum("sessions"),
        "ytd_sessions_per_reader": ytd_ratio("sessions", "readers"),
        "ytd_pages_per_session": ytd_ratio("pv", "sessions"),
    }
    return MetricBlock(_group_by_month(pageviews).agg(*named(counts)), metrics)
