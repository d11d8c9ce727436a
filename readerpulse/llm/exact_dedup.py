"""Exact deduplication against a persistent index of text digests. No Python runs on executors."""

import string
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm.documents import filter_kept_documents, row_key, text_or_empty
from readerpulse.operators.joins import join_lookup
from readerpulse.sources.folders import Folder
from readerpulse.sources.workspace import materialize, make_scratch_path

_BUCKET_DIR_PREFIX = "buckets-"


def text_digest(text: Column) -> Column:
    """Compute the 32-byte SHA-256 digest of the text after lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """A persistent index mapping each ingested text's digest to its canonical row's ``keep_id``.

    Stored as a single-writer Parquet table under ``path``, bucketed and sorted by digest. Each
    batch is repartitioned to match the buckets, so neither the index nor the text is shuffled.
    The number of ``buckets`` is fixed when the index is created and defaults to
    ``spark.sql.shuffle.partitions``. If ``path`` is omitted, a new index is created in the shared
    folder.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        root = Folder(spark, path or make_scratch_path(spark, "digests"))
        existing = [
            name.removeprefix(_BUCKET_DIR_PREFIX)
            for name in root.names()
            if name.startswith(_BUCKET_DIR_PREFIX)
        ]
        requested = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(existing[0] if existing else requested)
        table_dir = root / f"{_BUCKET_DIR_PREFIX}{self.buckets}"
        table_dir.mark("_INDEX")
        self._spark = spark
        self.table = f"digest_index_{sha256(table_dir.path.encode()).hexdigest()[:24]}"
        location = table_dir.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) "
            "USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self.table)
        return self._spark.table(self.table)

    def unseen(self, groups_df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a bucketed sort-merge anti-join."""
        return self._merge(groups_df, "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and return a keep/drop decision for each input row.

        An already indexed text keeps its canonical row. For a new text, the row with the largest
        id becomes canonical; a null id is chosen only if all ids are null. The output has the
        row's ``key`` and ``digest``, the canonical ``keep_id``, the ``group_size`` of matching
        texts in this batch, and ``kept``, which is also true for copies of the canonical row.
        Idempotent: reprocessing a batch, e.g. after a failure, returns the same decisions.
        """
        hashed_df = materialize(
            docs.select(row_key(), text_digest(text_or_empty()).alias("digest"))
        )
        groups_df = materialize(
            hashed_df.groupBy("digest").agg(
                F.max("key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        self.unseen(groups_df.select("digest", "keep_id")).write.insertInto(self.table)
        # Files from an interrupted append can appear later, leaving duplicate digests in the index.
        canonical_df = (
            self._merge(groups_df.drop("keep_id"), "inner")
            .groupBy("digest")
            .agg(
                F.max("keep_id").alias("keep_id"),
                F.max("group_size").alias("group_size"),
            )
        )
        decisions_df = join_lookup(hashed_df, canonical_df, "digest")
        return decisions_df.withColumn(
            "kept", F.col("key.doc_id").eqNullSafe(F.col("keep_id"))
        )

    def _merge(self, groups_df: DataFrame, how: str) -> DataFrame:
        bucketed_df = groups_df.repartition(self.buckets, "digest")
        return bucketed_df.join(self.entries().hint("merge"), "digest", how)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Deduplicate ``docs`` by text, also dropping texts already in ``index`` under another id."""
    return filter_kept_documents(
        docs, (index or DigestIndex(docs.sparkSession)).admit(docs)
    )
