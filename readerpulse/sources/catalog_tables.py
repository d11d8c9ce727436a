"""Date-partitioned output tables registered in the session catalog."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from readerpulse.functions.dates import is_in_dates
from readerpulse.functions.periods import Period
from readerpulse.sources.stored import collect_distinct_dates, save_in_catalog
from readerpulse.sources.workspace import materialize, make_scratch_path


class CatalogTable:
    """A catalog table created on first write. Concurrent writers are not supported.

    If no ``name`` is given, a unique one is generated and the data is stored in the shared folder.
    """

    def __init__(
        self, spark: SparkSession, name: str | None, schema: str, partition_by: str
    ):
        self._spark = spark
        self._no_rows = spark.createDataFrame([], schema).limit(0)
        self._location = {} if name else {"path": make_scratch_path(spark, "table")}
        self.name = name or f"readerpulse_{uuid4().hex}"
        self.partition_by = partition_by

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table in declared column order. Return an empty DataFrame if it is missing."""
        if not self.exists():
            return self._no_rows
        return self._spark.table(self.name).select(*self._no_rows.columns)

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Overwrite the partitions in ``period`` with ``df``, leaving other partitions unchanged.

        Partitions are replaced only after all rows are written, and those with no new rows are
        truncated last. A failure while computing or writing ``df`` leaves the data unchanged.
        """
        df = materialize(df.hint("rebalance", self.partition_by))
        if not self.exists():
            writer = self._no_rows.write.partitionBy(self.partition_by)
            writer.saveAsTable(
                self.name, partitionOverwriteMode="dynamic", **self._location
            )
        has_new_rows = is_in_dates(
            self.partition_by, collect_distinct_dates(df, self.partition_by)
        )
        stale_df = self.read().where(period.contains(self.partition_by) & ~has_new_rows)
        stale_dates = collect_distinct_dates(stale_df, self.partition_by)
        save_in_catalog(df, self.name, self.partition_by)
        for value in stale_dates:
            self._spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION (`{self.partition_by}` = '{value}') "
                "BY NAME SELECT * FROM {nothing}",
                args={"name": self.name},
                nothing=self._no_rows.drop(self.partition_by),
            )
