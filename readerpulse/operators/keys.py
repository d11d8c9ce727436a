"""Deduplication by key and key uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import max_struct, min_struct


class DuplicateKeyError(ValueError):
    """Raised when a table that should have one row per key contains duplicate keys."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError``, with an example, if any key is duplicated."""
    duplicates = df.groupBy(*keys).count().where(F.col("count") > 1)
    duplicate_count, example = duplicates.agg(F.count("*"), min_struct(*keys)).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} repeated keys, such as {example.asDict()}"
        )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the maximum row per key by ``order_by``, which must list all non-key columns.

    Ordering by the whole row eliminates ties, so the result is deterministic regardless of
    batching or arrival order.
    """
    max_rows = df.groupBy(*keys).agg(max_struct(*order_by).alias("winner"))
    return max_rows.select(*keys, "winner.*").select(*df.columns)
