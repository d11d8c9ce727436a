"""Load raw page events into a clean table and a quarantine table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import hash_salt, total
from readerpulse.functions.dates import is_in_dates, month_start
from readerpulse.functions.periods import Period
from readerpulse.functions.rules import first_match
from readerpulse.functions.sketches import approx_distinct
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS
from readerpulse.sources.stored import (
    WriteDistribution,
    StoredTable,
    collect_distinct_dates,
)
from readerpulse.sources.workspace import materialize

ACCEPTED = "accepted"
REQUIRED_FIELDS = ("pageview_id", "agent_id", "source_app")
EVENTS_PER_FILE = 500_000
CLEAN_SCHEMA = f"{PAGE_EVENTS.ddl}, date date"
QUARANTINE_SCHEMA = f"{CLEAN_SCHEMA}, status string, month_start date"


def event_status() -> Column:
    """Return ``no_<field>`` for the first null or empty required field, otherwise ``accepted``."""
    rules = (
        (F.isnull(name) | (F.col(name) == ""), f"no_{name}") for name in REQUIRED_FIELDS
    )
    return first_match(rules, F.lit(ACCEPTED))


def estimate_daily_volumes(events: DataFrame) -> DataFrame:
    """Return the approximate count of distinct event ids per ``date`` as ``ids``."""
    return materialize(
        events.groupBy("date").agg(approx_distinct("event_id").alias("ids"))
    )


def deduplicate_and_repartition(
    events: DataFrame, volumes: DataFrame, events_per_file: int = EVENTS_PER_FILE
) -> DataFrame:
    """Drop duplicate events and repartition by output file.

    Duplicates are combined map-side before the shuffle, so they cannot cause skew. Each date
    is then split into files by a hash of the event id.
    """
    num_events = volumes.agg(total("ids")).first()[0]
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        num_events // events_per_file,
    )
    salt = hash_salt(F.ceil(F.col("ids") / events_per_file), "event_id").alias("file")
    salted = (
        events.distinct()
        .join(F.broadcast(volumes), "date")
        .select(*events.columns, salt)
    )
    return salted.repartition(num_partitions, "date", "file").drop("file")


def get_event_tables(
    spark: SparkSession, target: str | None, quarantine: str | None = None
) -> tuple[StoredTable, StoredTable]:
    """Return the clean events table and its quarantine table, by default at a sibling path."""
    clean_table = StoredTable(spark, target, "date", WriteDistribution.AS_GIVEN)
    return clean_table, StoredTable(
        spark, quarantine or f"{clean_table.path}_quarantine", "month_start"
    )


def load_events(
    raw_events: DataFrame, clean_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Validate ``raw_events`` and overwrite their receipt dates in both tables."""
    events = raw_events.withColumns(
        {"date": F.to_date("_pt"), "status": event_status()}
    )
    is_valid = F.col("status") == ACCEPTED
    volumes = estimate_daily_volumes(events)
    dates = collect_distinct_dates(volumes, "date")
    clean_table.replace_partitions(
        deduplicate_and_repartition(events.where(is_valid).drop("status"), volumes),
        dates,
    )

    rejected = (
        events.where(~is_valid)
        .distinct()
        .withColumn("month_start", month_start("date"))
    )
    months = {day.replace(day=1) for day in dates}
    quarantine_table.replace_where(rejected, is_in_dates("date", dates), months)


def page_events_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Write valid, deduplicated page events by receipt date, and quarantine invalid ones.

    A load overwrites only the dates it contains, in both tables. The quarantine table is
    sparse, so it is partitioned by month; it defaults to a path next to ``target``. ``days``
    limits the load to an inclusive range of receipt dates. Returns counts of the stored
    events and interactions per date and status.
    """
    clean_table, quarantine_table = get_event_tables(spark, target, quarantine)
    load_events(
        Inputs(spark, data_dir).read(PAGE_EVENTS, days and Period(*days)),
        clean_table,
        quarantine_table,
    )
    accepted = clean_table.read(CLEAN_SCHEMA).withColumn("status", F.lit(ACCEPTED))
    return (
        accepted.unionByName(
            quarantine_table.read(QUARANTINE_SCHEMA).drop("month_start")
        )
        .groupBy("date", "status")
        .agg(
            F.count("*").alias("event_count"),
            total(F.array_size("interactions")).alias("interaction_count"),
        )
    )
