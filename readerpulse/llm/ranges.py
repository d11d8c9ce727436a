"""Range partitioning helpers for running a globally ordered window across many tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 8


def long_array(values: list[int]) -> Column:
    """Build an array literal from one JSON string, since a JVM call per element would be slow."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def compute_range_bounds(df: DataFrame, column: str) -> list[int]:
    """Return sorted approximate quantiles of an integer column, a few per shuffle partition."""
    num_ranges = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = F.from_json(
        F.lit(str([i / num_ranges for i in range(1, num_ranges)])), "array<double>"
    )
    bounds = df.agg(F.percentile_approx(column, quantiles, 2 * num_ranges)).first()[0]
    return sorted(set(bounds or ()))


def range_index(value: Column, bounds: list[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = long_array(bounds)
    strides = long_array(
        [2**power for power in reversed(range(len(bounds).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(bounds_array, (index + stride - 1).cast("int")) <= value
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0).cast("long"), advance).cast("int")
