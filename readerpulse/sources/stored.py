"""Output tables stored as plain Parquet for portability, with writes that are safe to rerun."""

from collections.abc import Callable, Collection, Iterator
from datetime import date
from enum import Enum, auto
from secrets import randbelow

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.sources.folders import Folder
from readerpulse.sources.workspace import make_scratch_path

# Spark's readers skip names that start with an underscore.
_JOURNAL = "_journal"
_SUCCESS_MARKER = "_SUCCESS"
_EMPTIED = "_EMPTIED"
_PUBLISHED = "_PUBLISHED"

_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"


class WriteDistribution(Enum):
    """How the rows of a partitioned table are distributed across write tasks."""

    # Row count scales with traffic: rebalance to split skewed dates across multiple tasks.
    FACTS = auto()
    # A few aggregated rows per date regardless of traffic: write one file per partition.
    SUMMARY = auto()
    # Preserve the caller's partitioning.
    AS_GIVEN = auto()


class StoredTable:
    """A single-writer Parquet table, optionally partitioned by a date column.

    If no ``path`` is given, a unique one is generated in the shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        partition_by: str | None = None,
        layout: WriteDistribution = WriteDistribution.FACTS,
    ):
        self._spark = spark
        self._folder = Folder(spark, path or make_scratch_path(spark, "table"))
        self._layout = layout
        self.path = self._folder.path
        self.partition_by = partition_by

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table in ``schema`` column order. Return an empty DataFrame if it is missing."""
        schema = _to_struct_type(schema)
        if not self.exists():
            return self._no_rows(schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(_quote_identifier, schema.names))
        )

    def read_partitions(
        self, schema: StructType | str, dates: Collection[date]
    ) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in other partitions."""
        schema = _to_struct_type(schema)
        paths = [
            f"{self.path}/{self.partition_by}={value}"
            for value in self._occupied(dates)
        ]
        if not paths:
            return self._no_rows(schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def partitions(self) -> list[date]:
        """List the dates of existing partitions in ascending order."""
        values = (
            name.removeprefix(f"{self.partition_by}=") for name in self._folder.names()
        )
        return [date.fromisoformat(value) for value in values if value[0].isdigit()]

    def append(self, df: DataFrame) -> None:
        # A job commits every file in its attempt directory. A random attempt ID avoids
        # committing files left behind by an earlier job that was killed.
        writer = self._writer(df).option(_ATTEMPT_ID_SETTING, 1 + randbelow(2**30))
        writer.mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Create or fully overwrite the table, and return its new contents.

        An existing table is truncated only after ``df`` is fully written to a staging directory.
        The staged files are then moved in; ``finish_replacement`` resumes an interrupted move.
        """
        table_prefixes = ("_", ".", "part-", f"{self.partition_by}=")
        unexpected = [
            name for name in self._folder.names() if not name.startswith(table_prefixes)
        ]
        if unexpected:
            raise ValueError(
                f"{self.path} is not an output table: it holds {unexpected[0]}"
            )
        self.finish_replacement(df.schema)
        if not self.exists():
            self._writer(df).parquet(self.path)
            return self.read(df.schema)
        with self._replacements().staging_area("table@") as staging_dir:
            self._writer(df).parquet(f"{staging_dir.path}/rows")
            staging_dir.mark(_SUCCESS_MARKER)
            self._move_in(staging_dir, df.schema)
        return self.read(df.schema)

    def finish_replacement(self, schema: StructType) -> None:
        """Complete any interrupted table overwrite whose data was fully staged."""
        for staging_dir in _find_unpublished_stages(self._replacements()):
            self._move_in(staging_dir, schema)

    def replace_partitions(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, leaving other partitions unchanged.

        Any of these partitions with no new rows is truncated. If interrupted, rerun the write.
        """
        self._publish(self._writer(df), df.schema, dates)

    def merge(
        self,
        schema: StructType | str,
        dates: Collection[date],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite the partitions for ``dates`` by applying ``merge_fn`` to their existing rows.

        The existing rows may be the only copy, and partition overwrites are not atomic. The result
        is therefore staged in a journal directory, from which the next merge can recover an
        interrupted overwrite. If ``merge_fn`` is not idempotent, pass a ``batch`` ID to avoid
        double counting: each batch ID is applied only once.
        """
        schema = _to_struct_type(schema)
        self.recover(schema)
        journal = self._folder / _JOURNAL
        if not dates or (batch and (journal / "applied" / batch).exists()):
            return
        merged_df = merge_fn(self.read_partitions(schema, dates)).select(*schema.names)
        existing_dates = self._occupied(dates)
        if not existing_dates and not batch:
            self.replace_partitions(merged_df, dates)
            return
        with (journal / "staged").staging_area(f"{batch or 'merge'}@") as staging_dir:
            for value in existing_dates:
                (staging_dir / "replaces").mark(str(value))
            self._writer(merged_df).parquet(f"{staging_dir.path}/rows")
            staging_dir.mark(_SUCCESS_MARKER)
            self._publish_stage(staging_dir, schema)

    def replace_where(
        self, df: DataFrame, condition: Column, dates: Collection[date]
    ) -> None:
        """Replace rows matching ``condition`` with ``df`` in the partitions for ``dates``."""
        self.merge(
            df.schema,
            dates,
            lambda target_df: target_df.where(~condition).unionByName(df),
        )

    def upsert(self, df: DataFrame, keys: list[str], dates: Collection[date]) -> None:
        """Upsert ``df`` by ``keys`` into the partitions for ``dates``. Null keys never match."""

        def upsert_rows(target_df: DataFrame) -> DataFrame:
            return target_df.join(df, keys, "left_anti").unionByName(df)

        self.merge(df.schema, dates, upsert_rows)

    def add(self, counts: DataFrame, keys: list[str], batch: str) -> None:
        """Add ``counts`` to the existing totals with the same keys, once per ``batch`` ID."""
        keys = [*keys, self.partition_by]
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in keys
        ]

        def sum_counts(target_df: DataFrame) -> DataFrame:
            return target_df.unionByName(counts).groupBy(*keys).agg(*sum_exprs)

        self.merge(
            counts.schema,
            collect_distinct_dates(counts, self.partition_by),
            sum_counts,
            batch,
        )

    def recover(self, schema: StructType | str) -> None:
        """Complete any interrupted merge whose data was fully staged in the journal."""
        for staging_dir in _find_unpublished_stages(self._folder / _JOURNAL / "staged"):
            self._publish_stage(staging_dir, _to_struct_type(schema))

    def _replacements(self) -> Folder:
        return self._folder.parent() / f"_{self.path.rpartition('/')[2]}_replacements"

    def _move_in(self, staging_dir: Folder, schema: StructType) -> None:
        if not (staging_dir / _EMPTIED).exists():
            empty_writer = self._no_rows(schema).write
            if self.partition_by:
                empty_writer = empty_writer.partitionBy(self.partition_by)
            _overwrite(empty_writer, self.path, "static")
            staging_dir.mark(_EMPTIED)
        staged_data_dir = staging_dir / "rows"
        for name in set(staged_data_dir.names()) - {_SUCCESS_MARKER}:
            (staged_data_dir / name).move_to(self._folder / name)
        staging_dir.mark(_PUBLISHED)

    def _publish_stage(self, staging_dir: Folder, schema: StructType) -> None:
        staged_df = self._spark.read.schema(schema).parquet(f"{staging_dir.path}/rows")
        replaced_dates = [
            date.fromisoformat(name) for name in (staging_dir / "replaces").names()
        ]
        self._publish(
            staged_df.write.partitionBy(self.partition_by), schema, replaced_dates
        )
        batch = staging_dir.path.rpartition("/")[2].partition("@")[0]
        (self._folder / _JOURNAL / "applied").mark(batch)
        staging_dir.mark(_PUBLISHED)

    def _publish(
        self, writer: DataFrameWriter, schema: StructType, dates: Collection[date]
    ) -> None:
        existing_dates = self._occupied(dates)
        files_before = {
            folder: folder.names() for folder in map(self._partition, existing_dates)
        }
        _overwrite(writer, self.path, "dynamic")
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        for folder, files in files_before.items():
            if folder.names() == files:
                empty_df = self._no_rows(schema).drop(self.partition_by)
                _overwrite(empty_df.write, folder.path, "static")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by is None:
            return df.write
        if self._layout is WriteDistribution.FACTS:
            df = df.hint("rebalance", self.partition_by)
        elif self._layout is WriteDistribution.SUMMARY:
            df = df.repartition(
                self._spark.sparkContext.defaultParallelism, self.partition_by
            )
        return df.write.partitionBy(self.partition_by)

    def _occupied(self, dates: Collection[date]) -> list[date]:
        return sorted(set(self.partitions()).intersection(dates))

    def _partition(self, value: date) -> Folder:
        return self._folder / f"{self.partition_by}={value}"

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self._spark.range(1).select(*null_columns).limit(0)


def save_in_catalog(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Overwrite a catalog table, or only the partitions in ``df`` if ``partition_by`` is set."""
    spark = df.sparkSession
    if not partition_by or not spark.catalog.tableExists(table):
        df.write.saveAsTable(table, mode="overwrite", partitionBy=partition_by)
        return
    # insertInto reads the partition overwrite mode from the session config, not writer options.
    previous_mode = spark.conf.get(_OVERWRITE_MODE_SETTING)
    spark.conf.set(_OVERWRITE_MODE_SETTING, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE_SETTING, previous_mode)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in ``column``, ascending. At one per day, it is small."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def _find_unpublished_stages(staging_root: Folder) -> Iterator[Folder]:
    for staging_dir in (staging_root / name for name in staging_root.names()):
        markers = staging_dir.names()
        if _SUCCESS_MARKER in markers and _PUBLISHED not in markers:
            yield staging_dir


def _overwrite(writer: DataFrameWriter, path: str, partition_mode: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", partition_mode).parquet(
        path
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _quote_identifier(name: str) -> str:
    return f"`{name}`"
