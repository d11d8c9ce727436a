"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from readerpulse.sources.folders import Folder
from readerpulse.sources.stored import StoredTable
from readerpulse.sources.workspace import cached

# Late data is always accepted, so state is never evicted and may outgrow executor memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    table: StoredTable,
    poll_seconds: int | None,
) -> None:
    """Process the available files and stop, or poll until stopped if ``poll_seconds`` is set.

    The checkpoint is stored next to the table because neither is usable without the other.
    """
    checkpoint = Folder(spark, f"{table.path}_checkpoint")
    if Folder(spark, table.path).names() and not checkpoint.exists():
        raise FileNotFoundError(
            f"{table.path} holds rows, but {checkpoint.path} is missing"
        )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    timestamped = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*df.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


def write_complete_snapshots(
    totals: DataFrame,
    table: StoredTable,
    poll_seconds: int | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the table with the full aggregate after each batch, applying ``transform`` if given.

    Intended for aggregates that stay small because they group by calendar period. Writes are
    idempotent.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(transform(batch_df) if transform else batch_df)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    _run_query(totals.sparkSession, writer, table, poll_seconds)


def apply_changes(
    changes: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, str], None],
    poll_seconds: int | None,
) -> None:
    """Call ``process_batch`` with each batch's new or updated rows and the batch name.

    The name is stable across replays.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, f"batch-{batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch)
    with _use_default_settings(changes.sparkSession, ROCKSDB_STATE_SETTINGS):
        _run_query(changes.sparkSession, writer, table, poll_seconds)
