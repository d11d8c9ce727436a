"""Approximate distinct counts using mergeable, bounded-size HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, as_column

# 2**16 registers: at most 64 KB per sketch and a standard error of 0.4%, so a 2% error is
# five standard deviations. Counts are practically exact up to a few thousand ids.
PRECISION = 16


def build_sketch(ids: ColumnOrName) -> Column:
    """Aggregate the group's non-null ids into an HLL sketch.

    Ids are hashed first because Spark's sketch ignores empty strings, which are valid ids here.
    """
    ids = as_column(ids)
    return F.hll_sketch_agg(F.when(ids.isNotNull(), F.xxhash64(ids)), PRECISION)


def approx_distinct(ids: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null ids in the group."""
    return F.hll_sketch_estimate(build_sketch(ids))


def estimate_union_count(sketches: ColumnOrName) -> Column:
    """Estimate the number of distinct ids in the union of the group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
