"""Helpers for the documents table: reading, row keys and train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.operators.joins import bloom_anti_join, bloom_semi_join
from readerpulse.sources.workspace import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    return docs.select(doc_id(), text_or_empty().alias("text"), *extra_cols)


def row_key() -> Column:
    """Build a composite key from the id and text hash, since ids may be duplicated or null."""
    # A consistent key type lets joins avoid a cast and reuse existing partitioning.
    return F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def join_documents_by_key(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Join ``keyed_df`` to the documents on ``key``, adding each document as the struct ``row``.

    Documents are deduplicated by key, with row content as the tiebreaker. Duplicates are dropped
    map-side, and the text is shuffled only once.
    """
    return _deduplicate_by_key(docs).join(keyed_df, "key")


def prefilter_by_keys(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Bloom-filter ``docs`` to keys in ``keyed_df``. Shuffles no text; may keep false positives."""
    return bloom_semi_join(_to_keyed_rows(docs), keyed_df, "key").select("row.*")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one document per ``key`` flagged as ``kept``. ``decisions_df`` must cover every row.

    Most documents are neither dropped nor duplicated and bypass the shuffle. Only the rest, plus
    a few Bloom filter false positives, are shuffled.
    """
    affected_keys = materialize(
        decisions_df.groupBy("key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    dropped_keys = affected_keys.where(~F.col("kept"))
    deduped_df = _deduplicate_by_key(prefilter_by_keys(docs, affected_keys)).join(
        dropped_keys, "key", "left_anti"
    )
    return (
        bloom_anti_join(_to_keyed_rows(docs), affected_keys, "key")
        .unionByName(deduped_df)
        .select("row.*")
    )


def _to_keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"), *extra_cols)


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("content")) == 1
    tiebreaker = F.struct(
        F.isnull("text"), *(docs[f"`{c}`"] for c in docs.drop("text").columns)
    )
    keyed_df = _to_keyed_rows(docs, F.to_json(tiebreaker).alias("content"))
    return keyed_df.withColumn("first", is_first).where("first").select("key", "row")


def held_out(folds: int, fold: int) -> Column:
    """Check whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def aggregate_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Average ``label`` per ``doc_id``, ignoring null ids and labels other than 0 or 1."""
    valid_df = labels_df.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy(doc_id()).agg(F.avg("label").alias("label"))
