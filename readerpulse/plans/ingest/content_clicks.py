"""Aggregate the raw feeds into daily views and product clicks by channel and content type."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.dates import month_start
from readerpulse.functions.periods import Period
from readerpulse.functions.traffic import is_site_event, product_clicks
from readerpulse.operators.content import build_page_leaf_lookup, with_content_parents
from readerpulse.operators.joins import join_lookup
from readerpulse.operators.subscribers import PAGEVIEW_KEY
from readerpulse.plans.ingest.events import CLEAN_SCHEMA, get_event_tables, load_events
from readerpulse.plans.ingest.pageviews import (
    CURRENT_SCHEMA,
    merge_pageviews,
    get_pageview_tables,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CATALOG, PAGE_EVENTS, PAGEVIEWS
from readerpulse.sources.stored import WriteDistribution, StoredTable
from readerpulse.sources.workspace import materialize

DateRange = tuple[date | None, date | None]

DAY_CHANNEL_KEY = ["date", "session_channel_2"]
CONTENT_TYPE_COLUMNS = ["content_type_1", "content_type_2"]
COUNT_COLUMNS = ["num_pv", "clicked_pv", "num_pclicks"]
CONTENT_CLICKS_SCHEMA = """
    date date, session_channel_2 string, content_type_1 string, content_type_2 string,
    num_pv bigint, clicked_pv bigint, num_pclicks bigint, month_start date
"""


def content_clicks(
    events: DataFrame, pageviews: DataFrame, page_lookup: DataFrame
) -> DataFrame:
    """Count tracked views and clicks per date, channel and content type from the loaded tables.

    Views are aggregated per page before the join to ``page_lookup`` to avoid skew on popular pages.
    """
    pageview_clicks = (
        events.where(is_site_event())
        .groupBy(*PAGEVIEW_KEY)
        .agg(F.min("ga_id").alias("ga_id"), F.sum(product_clicks()).alias("clicks"))
    )
    page_counts = (
        pageviews.join(pageview_clicks, PAGEVIEW_KEY)
        .groupBy(*DAY_CHANNEL_KEY, "ga_id")
        .agg(
            F.count("*").alias("num_pv"),
            F.count_if(F.col("clicks") > 0).alias("clicked_pv"),
            F.sum("clicks").alias("num_pclicks"),
        )
    )
    return (
        join_lookup(page_counts, page_lookup, "ga_id")
        .fillna(vocabulary.OTHER_CONTENT, CONTENT_TYPE_COLUMNS)
        .groupBy(*DAY_CHANNEL_KEY, *CONTENT_TYPE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def refresh_content_clicks(
    events: StoredTable,
    pageviews: StoredTable,
    page_lookup: DataFrame,
    days: Period,
    table: StoredTable,
) -> None:
    """Overwrite ``days`` in ``table``, reading only the source partitions that cover them."""
    dates = days.select(events.partitions())
    weeks = days.week_ends().select(pageviews.partitions())
    daily_counts = content_clicks(
        events.read_partitions(CLEAN_SCHEMA, dates),
        pageviews.read_partitions(CURRENT_SCHEMA, weeks).where(days.contains("date")),
        page_lookup,
    ).withColumn("month_start", month_start("date"))
    months = {day.replace(day=1) for day in dates}
    existing_months = days.month_starts().select(table.partitions())
    table.replace_where(
        daily_counts, days.contains("date"), months.union(existing_months)
    )


def content_ctr_refresh(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[DateRange] = defaults.CONTENT_REFRESH_RANGES,
    target: str | None = None,
    events_table: str | None = None,
    pageviews_table: str | None = None,
    load: bool = True,
    overrides: Mapping[str, str] = vocabulary.LEAF_OVERRIDES,
    groups: Mapping[str, Sequence[str]] = vocabulary.CONTENT_GROUPS,
    families: Mapping[str, Sequence[str]] = vocabulary.CONTENT_FAMILIES,
) -> DataFrame:
    """Refresh the daily table of views and product clicks by channel and content type.

    Each inclusive date range in ``ranges`` is one refresh, which reads and overwrites only its
    own dates and loses no existing dates on failure. The sources are the clean ``events_table``
    and ``pageviews_table``, which default to paths next to ``target``. The dates spanned by the
    ranges are loaded into them first; disable ``load`` if other jobs keep them up to date. Pages
    missing from the catalog are classified as ``Other``. Returns the full table.
    """
    inputs = Inputs(spark, data_dir)
    table = StoredTable(spark, target, "month_start", WriteDistribution.SUMMARY)
    events, event_quarantine = get_event_tables(
        spark, events_table or f"{table.path}_events"
    )
    pageviews, pageview_quarantine = get_pageview_tables(
        spark, pageviews_table or f"{table.path}_pageviews"
    )
    periods = [Period(*date_range) for date_range in ranges]
    if load and periods:
        load_period = _get_covering_period(periods)
        load_events(inputs.read(PAGE_EVENTS, load_period), events, event_quarantine)
        merge_pageviews(
            inputs.read(PAGEVIEWS, load_period), pageviews, pageview_quarantine
        )
    leaf_lookup = build_page_leaf_lookup(inputs.read(PAGE_CATALOG), overrides)
    taxonomy = with_content_parents(leaf_lookup, groups, families)
    page_lookup = materialize(taxonomy.select("ga_id", *CONTENT_TYPE_COLUMNS))
    for period in periods:
        refresh_content_clicks(events, pageviews, page_lookup, period, table)
    return table.read(CONTENT_CLICKS_SCHEMA).drop("month_start")


def _get_covering_period(periods: Sequence[Period]) -> Period | None:
    """Return the smallest period covering ``periods``, or None (all rows) if both ends are open."""
    starts = [period.first for period in periods]
    ends = [period.last for period in periods]
    start = None if None in starts else min(starts)
    end = None if None in ends else max(ends)
    return Period(start, end) if start or end else None
