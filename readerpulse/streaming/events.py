"""Streaming tables built from page events.

An event can be redelivered after any delay, and there are too many ids to keep in the state
store indefinitely. A duplicate has the same date and id as its original, so events are
deduplicated against the matching date and id range of a stored table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import month_start, week_end
from readerpulse.functions.traffic import (
    SESSION_TIMEOUT,
    is_product_click,
    product_clicks,
)
from readerpulse.operators.events import flat_interactions, filter_site_events
from readerpulse.operators.sessions import merge_visits, build_visit_fragments
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS
from readerpulse.sources.stored import (
    WriteDistribution,
    StoredTable,
    collect_distinct_dates,
)
from readerpulse.sources.workspace import cached
from readerpulse.streaming.runner import apply_changes

SEEN_EVENTS_SCHEMA = "event_id bigint, date date, batch string, month_start date"
WINDOWS_SCHEMA = """
    window_start timestamp_ntz, source_app string, event_count bigint, num_pclicks bigint,
    month_start date
"""
VISITS_SCHEMA = """
    agent_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint,
    end_week date
"""


def _read_batch_range(
    batch: DataFrame, table: StoredTable, schema: StructType | str
) -> DataFrame:
    """Read the rows of a month-partitioned table within the batch's date and event id ranges."""
    bounds = [
        agg_fn(column) for column in ("date", "event_id") for agg_fn in (F.min, F.max)
    ]
    batch_stats = batch.agg(F.collect_set(month_start("date")), *bounds)
    months, min_date, max_date, min_id, max_id = batch_stats.first()
    return table.read_partitions(schema, months).where(
        F.col("date").between(min_date, max_date)
        & F.col("event_id").between(min_id, max_id)
    )


def _apply_new_events(
    events: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, str], None],
    poll_seconds: int | None,
) -> None:
    """Call ``process_batch`` with each batch's events, deduplicated across batches.

    Event ids are recorded with their batch name in a table next to the target, so a replayed
    batch still treats its own events as new.
    """
    dedup_state = StoredTable(events.sparkSession, f"{table.path}_seen", "month_start")

    def process_new_events(batch: DataFrame, batch_name: str) -> None:
        already_seen = _read_batch_range(batch, dedup_state, SEEN_EVENTS_SCHEMA).where(
            F.col("batch") != batch_name
        )
        with cached(
            batch.distinct().join(already_seen, "event_id", "left_anti")
        ) as new_events:
            process_batch(new_events, batch_name)
            metadata_columns = {
                "batch": F.lit(batch_name),
                "month_start": month_start("date"),
            }
            dedup_state.append(
                new_events.select("event_id", "date").withColumns(metadata_columns)
            )

    apply_changes(events, table, process_new_events, poll_seconds)


def stream_product_click_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each product click to a flat table exactly once, as its event arrives.

    Deduplicating against the target table handles both redelivered events and replayed batches.
    """
    events = filter_site_events(
        Inputs(spark, data_dir).stream(PAGE_EVENTS, files_per_batch)
    )
    event_columns = ["date", "pageview_id", "agent_id", "ga_id"]
    clicks = (
        flat_interactions(events, "event_id", *event_columns)
        .where(is_product_click("element_name"))
        .select(
            "event_id",
            F.col("position").alias("click_position"),
            *event_columns,
            "element_name",
        )
        .withColumn("month_start", month_start("date"))
    )
    table = StoredTable(spark, target, "month_start")

    def append_new_clicks(batch: DataFrame, _: str) -> None:
        stored_clicks = _read_batch_range(batch, table, batch.schema)
        table.append(
            batch.distinct().join(
                stored_clicks, ["event_id", "click_position"], "left_anti"
            )
        )

    apply_changes(clicks, table, append_new_clicks, poll_seconds)
    return table.read(clicks.schema).drop("month_start")


def count_events_by_window(events: DataFrame) -> DataFrame:
    """Count events and sum ``clicks`` per app in one-hour windows that slide every 30 minutes."""
    return (
        events.withColumn(
            "window_start", F.window("event_time", "1 hour", "30 minutes")["start"]
        )
        .groupBy("window_start", "source_app")
        .agg(F.count("*").alias("event_count"), F.sum("clicks").alias("num_pclicks"))
        .withColumn("month_start", month_start("window_start"))
    )


def stream_hourly_product_clicks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain event and product click counts per app in one-hour windows with a 30-minute slide.

    There is no watermark: a single device clock running ahead would advance it past valid events.
    """
    events = filter_site_events(
        Inputs(spark, data_dir).stream(PAGE_EVENTS, files_per_batch)
    )
    valid_events = events.where(all_not_null("event_time")).withColumn(
        "clicks", product_clicks()
    )
    table = StoredTable(spark, target, "month_start", WriteDistribution.SUMMARY)

    def update_counts(new_events: DataFrame, batch: str) -> None:
        table.add(
            count_events_by_window(new_events), ["window_start", "source_app"], batch
        )

    event_clicks = valid_events.select(
        "event_id", "date", "event_time", "source_app", "clicks"
    )
    _apply_new_events(event_clicks, table, update_counts, poll_seconds)
    return table.read(WINDOWS_SCHEMA).drop("month_start")


def extend_visits(visits: StoredTable, events: DataFrame, batch: str) -> None:
    """Merge new events into the stored visits, which are partitioned by the week they end in.

    A merged visit ends with either a new event or a stored visit adjacent to one, so only those
    partitions are rewritten. Partitions too old to merge with the earliest new event are pruned.
    """
    fragments = build_visit_fragments(events, "agent_id", "event_time")
    event_weeks = collect_distinct_dates(
        events.select(week_end("event_time").alias("week")), "week"
    )
    if not event_weeks:
        return
    visits.recover(VISITS_SCHEMA)
    candidate_weeks = [
        week for week in visits.partitions() if (event_weeks[0] - week).days <= 7
    ]
    time_bounds = events.groupBy("agent_id").agg(
        (F.min("event_time") - SESSION_TIMEOUT).alias("since"),
        (F.max("event_time") + SESSION_TIMEOUT).alias("until"),
    )
    overlapping_visits = (
        visits.read_partitions(VISITS_SCHEMA, candidate_weeks)
        .join(time_bounds, "agent_id")
        .where(
            (F.col("visit_end") >= F.col("since"))
            & (F.col("visit_start") <= F.col("until"))
        )
    )

    def merge_fragments(stored_visits: DataFrame) -> DataFrame:
        merged = merge_visits(
            stored_visits.drop("end_week").unionByName(fragments), "agent_id"
        )
        return merged.withColumn("end_week", week_end("visit_end"))

    visits.merge(
        VISITS_SCHEMA,
        {*event_weeks, *collect_distinct_dates(overlapping_visits, "end_week")},
        merge_fragments,
        batch,
    )


def stream_agent_visits(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each device's events into visits, which end after over 30 minutes of inactivity.

    A late event can extend a stored visit or merge two visits, regardless of its delay.
    """
    events = filter_site_events(
        Inputs(spark, data_dir).stream(PAGE_EVENTS, files_per_batch)
    )
    valid_events = events.where(all_not_null("agent_id", "event_time"))
    visit_events = valid_events.select("event_id", "date", "agent_id", "event_time")
    table = StoredTable(spark, target, "end_week")
    _apply_new_events(visit_events, table, partial(extend_visits, table), poll_seconds)
    return table.read(VISITS_SCHEMA).drop("end_week")
