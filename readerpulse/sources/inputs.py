"""Schema-validated batch and streaming reads of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from readerpulse.functions.periods import Period
from readerpulse.sources.folders import Folder
from readerpulse.sources.schemas import SourceTable

CATALOG_PREFIX = "catalog:"
MAX_BYTES_PER_BATCH = 256 * 2**30
# By default, a file stream ignores new files timestamped over a week before the latest file.
MAX_FILE_AGE = "36500d"


class Inputs:
    """Reader for source tables stored under ``data_dir`` as ``NAME.parquet`` files or folders.

    Pass ``catalog:DATABASE`` as ``data_dir`` to read the same tables from the session catalog
    instead, regardless of their storage format.

    File listing and schema validation run once per table, on first use, so all reads through
    one instance see the same files.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        in_catalog = self._data_dir.startswith(CATALOG_PREFIX)
        self._database = (
            self._data_dir.removeprefix(CATALOG_PREFIX) if in_catalog else None
        )
        self._opened: dict[str, DataFrame] = {}

    def check(self, *tables: SourceTable) -> None:
        """Raise ``SchemaError`` unless each table has its declared columns and types."""
        for table in tables:
            if table.name not in self._opened:
                df = self._open(table)
                table.check(df.schema)
                self._opened[table.name] = df

    def read(self, table: SourceTable, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``period``.

        The date filter is pushed down to the scan and prunes partitions by day or ``week_end``.
        """
        self.check(table)
        df = self._opened[table.name]
        if period is not None:
            df = df.where(period.contains(table.dated_by))
            if table.day_partition in df.columns:
                df = df.where(period.contains(table.day_partition))
            if "week_end" in df.columns:
                df = df.where(period.week_ends().contains("week_end"))
        return df.select(*table.schema.names)

    def stream(
        self, table: SourceTable, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, limiting each micro-batch by size or file count."""
        self.check(table)
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if self._database:
            return reader.table(f"{self._database}.{table.name}").select(
                *table.schema.names
            )
        path = self._path(table)
        if Folder(self.spark, path).is_file():
            # The file source requires a directory or glob, so match the single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(table.schema).parquet(path)

    def _open(self, table: SourceTable) -> DataFrame:
        if self._database:
            return self.spark.table(f"{self._database}.{table.name}")
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: SourceTable) -> str:
        return f"{self._data_dir}/{table.name}.parquet"
