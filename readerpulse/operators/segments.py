"""Distinct user counts by segment, including totals for each dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.sketches import build_sketch


def with_totals(rows: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Explode each row into its original label and the total label, for every dimension.

    ``totals`` maps dimension columns to their total labels. A row with a null label appears
    only under the total. Also supports streaming DataFrames.
    """
    for dimension, total_label in totals.items():
        label = F.col(dimension)
        total = F.lit(total_label)
        labels = F.when(label != total, F.array(label, total)).otherwise(F.array(total))
        rows = rows.withColumn(dimension, F.explode(labels))
    return rows


def sketch_segments(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, str], sketch: Column
) -> DataFrame:
    """Aggregate an HLL ``sketch`` per key and segment, including totals.

    Only the finest-grained segments are sketched from the rows; totals merge those sketches.
    """
    base_sketches = rows.groupBy(*keys, *totals).agg(sketch.alias("sketch"))
    segments = with_totals(base_sketches, totals).groupBy(*keys, *totals)
    return segments.agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its estimated distinct count, ``users``."""
    return sketches.withColumn("users", F.hll_sketch_estimate("sketch")).drop("sketch")


def count_segment_users(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    exact: bool,
    ids: str = "user_id",
) -> DataFrame:
    """Count distinct non-null ids as ``users`` per key and segment, including totals.

    Distinct counts are not additive, so each total is counted separately, in a single pass
    over the rows. The approximate count shuffles only sketches; the exact count shuffles ids.
    """
    if not exact:
        return estimate_users(sketch_segments(rows, keys, totals, build_sketch(ids)))
    members = with_totals(rows.select(*keys, *totals, ids).distinct(), totals)
    return members.groupBy(*keys, *totals).agg(F.count_distinct(ids).alias("users"))
