"""Incrementally update tables from nightly pageview loads with late-arriving and restated rows."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, max_struct
from readerpulse.functions.dates import is_in_dates, moment, week_end
from readerpulse.operators.joins import join_null_safe
from readerpulse.operators.keys import deduplicate_by_max
from readerpulse.operators.subscribers import PAGEVIEW_KEY
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS
from readerpulse.sources.stored import (
    WriteDistribution,
    StoredTable,
    collect_distinct_dates,
)

LoadWindow = tuple[datetime | None, datetime | None]

# Keep the row from the latest load; the other columns are only tie-breakers within a load.
DEDUP_ORDER = (
    "loaded_at",
    "session_channel_2",
    "session_channel_3",
    "user_id",
    "session_index",
    "agent_day_session_pageview_index",
)
CURRENT_SCHEMA = f"{PAGEVIEWS.ddl}, week_end date"
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

WEEK_CHANNEL_KEY = ["week_end", "session_channel_2"]
WEEKLY_USERS_SCHEMA = """
    week_end date, session_channel_2 string, active_users bigint, first_published bigint,
    refreshed boolean
"""


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for ``start <= loaded_at < end``; a None bound is unbounded."""
    loaded_at = F.col("loaded_at")
    start_filter = F.lit(True) if start is None else loaded_at >= moment(start)
    return start_filter if end is None else start_filter & (loaded_at < moment(end))


def get_pageview_tables(
    spark: SparkSession, target: str | None, quarantine: str | None = None
) -> tuple[StoredTable, StoredTable]:
    """Return the current pageviews table and its quarantine table, by default at a sibling path."""
    current_table = StoredTable(spark, target, "week_end")
    return current_table, StoredTable(
        spark, quarantine or f"{current_table.path}_quarantine"
    )


def merge_pageviews(
    batch: DataFrame, current_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Upsert a batch into the current table, rewriting only the affected weekly partitions."""
    has_key = all_not_null(*PAGEVIEW_KEY)
    valid_rows = batch.where(has_key)

    def with_week_end(df: DataFrame) -> DataFrame:
        return df.withColumn("week_end", week_end("date"))

    def upsert_batch(existing: DataFrame) -> DataFrame:
        combined = existing.drop("week_end").unionByName(valid_rows)
        return with_week_end(deduplicate_by_max(combined, PAGEVIEW_KEY, DEDUP_ORDER))

    current_table.merge(
        CURRENT_SCHEMA,
        collect_distinct_dates(with_week_end(valid_rows), "week_end"),
        upsert_batch,
    )
    quarantine_table.append(
        batch.where(~has_key).distinct().subtract(quarantine_table.read(batch.schema))
    )


def pageviews_upsert(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[LoadWindow] = defaults.PAGEVIEW_LOADS,
    target: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert nightly loads, keeping the latest version of each duplicated or restated pageview.

    Each of ``loads`` is a range of load times. Loads may overlap, repeat or arrive out of order:
    an older row never replaces a newer one. Rows with a null key go to the quarantine table,
    which defaults to a path next to ``target``. Returns the full current table.
    """
    pageviews = Inputs(spark, data_dir).read(PAGEVIEWS)
    current_table, quarantine_table = get_pageview_tables(spark, target, quarantine)
    for start, end in loads:
        merge_pageviews(
            pageviews.where(loaded_between(start, end)), current_table, quarantine_table
        )
    return current_table.read(CURRENT_SCHEMA).drop("week_end")


def refresh_weekly_users(
    pageviews: DataFrame, counts_table: StoredTable, loaded_before: datetime | None
) -> None:
    """Recompute the weeks affected by rows loaded since the last refresh and before the cutoff.

    The load-time watermark is saved after the counts, so an interrupted refresh is rerun.
    Without a cutoff the latest load may still be in progress, so its weekly row counts are
    checkpointed too, and the next refresh also recomputes the weeks whose row counts have grown.
    """
    spark = pageviews.sparkSession
    checkpoint_table = StoredTable(spark, f"{counts_table.path}/_progress/loads")
    checkpoints = checkpoint_table.read(
        "loaded_before timestamp_ntz, open_rows bigint, open_load string"
    )
    watermark, _, open_load_json = (
        checkpoints.agg(max_struct(*checkpoints.columns)).first()[0] or (None,) * 3
    )

    dated_views = pageviews.where(all_not_null("date")).withColumn(
        "week_end", week_end("date")
    )
    new_views = dated_views.where(loaded_between(watermark, loaded_before))
    latest_load_by_week = dict(
        new_views.groupBy("week_end").agg(F.max("loaded_at")).collect()
    )
    if open_load_json and (loaded_before is None or loaded_before >= watermark):
        old_counts = json.loads(open_load_json)
        new_counts = _count_rows_per_week(dated_views, watermark - TIMESTAMP_RESOLUTION)
        changed_weeks = [
            date.fromisoformat(week)
            for week in new_counts
            if new_counts[week] != old_counts.get(week)
        ]
        latest_load_by_week = (
            dict.fromkeys(changed_weeks, watermark - TIMESTAMP_RESOLUTION)
            | latest_load_by_week
        )
    open_load_counts = {}
    if latest_load_by_week:
        loaded_before = (
            loaded_before or max(latest_load_by_week.values()) + TIMESTAMP_RESOLUTION
        )
        open_load_counts = _count_rows_per_week(
            dated_views, loaded_before - TIMESTAMP_RESOLUTION
        )
        weeks = sorted(latest_load_by_week)
        updated_counts = (
            dated_views.where(loaded_between(None, loaded_before))
            .where(F.col("date").between(weeks[0] - timedelta(6), weeks[-1]))
            .where(is_in_dates("week_end", weeks))
            .groupBy(*WEEK_CHANNEL_KEY)
            .agg(F.count_distinct("user_id").alias("active_users"))
            .withColumn("refreshed", F.lit(watermark is not None))
        )

        def with_first_published(existing: DataFrame) -> DataFrame:
            if watermark is None:
                return updated_counts.withColumn(
                    "first_published", F.col("active_users")
                )
            published = existing.select(*WEEK_CHANNEL_KEY, "first_published")
            return join_null_safe(updated_counts, published, WEEK_CHANNEL_KEY, "left")

        counts_table.merge(WEEKLY_USERS_SCHEMA, weeks, with_first_published)
    if latest_load_by_week or (
        loaded_before is not None and (watermark is None or loaded_before > watermark)
    ):
        checkpoint = spark.range(1).select(
            moment(loaded_before),
            F.lit(sum(open_load_counts.values())).cast("long"),
            F.lit(json.dumps(open_load_counts) if open_load_counts else None).cast(
                "string"
            ),
        )
        checkpoint_table.append(checkpoint.toDF(*checkpoints.columns))


def _count_rows_per_week(pageviews: DataFrame, loaded_at: datetime) -> dict[str, int]:
    counts = (
        pageviews.where(F.col("loaded_at") == moment(loaded_at))
        .groupBy("week_end")
        .count()
    )
    return {str(week): row_count for week, row_count in counts.collect()}


def weekly_users_late_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = defaults.LATE_REFRESH_CUTOFFS,
    target: str | None = None,
) -> DataFrame:
    """Update published weekly counts for late-arriving rows, skipping unaffected weeks.

    Each of ``cutoffs`` runs one refresh over the rows loaded before it, or all rows for None.
    The counts from the table's first refresh are preserved as ``first_published``.
    """
    pageviews = Inputs(spark, data_dir).read(PAGEVIEWS)
    counts_table = StoredTable(spark, target, "week_end", WriteDistribution.SUMMARY)
    for cutoff in cutoffs:
        refresh_weekly_users(pageviews, counts_table, cutoff)
    return counts_table.read(WEEKLY_USERS_SCHEMA)
