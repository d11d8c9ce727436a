"""Order-dependent session and visit transformations that avoid sorting a whole group in one task.

A placeholder agent or user can account for a large share of traffic, so a plain window
partitioned by session or agent would send all of those rows to a single task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import max_struct, min_struct
from readerpulse.functions.dates import time_bucket
from readerpulse.functions.traffic import SESSION_TIMEOUT
from readerpulse.operators.joins import join_null_safe, salt_skewed_keys, union_by_name
from readerpulse.sources.workspace import materialize


def with_first_touch(
    df: DataFrame,
    session_keys: Sequence[str],
    order_by: Sequence[str],
    carried: Mapping[str, str],
    spread_by: str = "pageview_id",
) -> DataFrame:
    """Add values from each session's first row to every row in the session.

    The first row is the minimum by ``order_by`` with nulls first, and ``carried`` maps a subset
    of those columns to output names. Session keys use null-safe equality. A typical session
    joins to one row, while skewed sessions are salted across tasks by ``spread_by``.
    """
    values = [
        min_struct(*order_by)[column].alias(name) for column, name in carried.items()
    ]
    first_rows = materialize(
        df.groupBy(*session_keys).agg(*values, F.count("*").alias("count"))
    )
    salted, replicas = salt_skewed_keys(
        df, first_rows.drop("count"), first_rows, session_keys, spread_by
    )
    return join_null_safe(salted, replicas, [*session_keys, "_salt"]).drop("_salt")


def with_previous_event(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    value: str,
    gap: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Add ``previous``: the value of the key's preceding event, if at most ``gap`` earlier.

    Events are range-partitioned by key, time and ``tiebreaker`` to keep partitions balanced under
    skew. Each partition's last event is copied to the next, where it serves only as lag input.
    """
    order_by = (key, time_col, tiebreaker)
    partitioned = materialize(
        events.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(max_struct(*dict.fromkeys([*order_by, value])).alias("last"))
        .withColumn("_lent", F.lit(True))
        .withColumn("_range", F.lead("_range").over(Window.orderBy("_range")))
        .where(F.isnotnull("_range"))
        .select("last.*", "_range", "_lent")
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    same_key = F.lag(key).over(window).eqNullSafe(F.col(key))
    within_gap = same_key & (F.lag(time_col).over(window) + gap >= F.col(time_col))
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_by_name([partitioned, boundary_rows])
        .repartitionById(num_partitions, "_range")
        .withColumn("previous", F.when(within_gap, F.lag(value).over(window)))
        .where(F.isnull("_lent"))
        .drop("_range", "_lent")
    )


def build_visit_fragments(
    events: DataFrame, key: str, time_col: str, gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Aggregate events into one visit fragment per key and time bucket of length ``gap``.

    Events in the same bucket are less than ``gap`` apart, so they always belong to one visit.
    """
    fragments = events.groupBy(key, time_bucket(time_col, gap).alias("_slot")).agg(
        F.min(time_col).alias("visit_start"),
        F.max(time_col).alias("visit_end"),
        F.count("*").alias("event_count"),
    )
    return fragments.drop("_slot")


def merge_visits(
    fragments: DataFrame, key: str, gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Merge each key's visits or fragments that overlap or are at most ``gap`` apart.

    The number of fragments per key is bounded by the time range, regardless of event count.
    """
    window = Window.partitionBy(key).orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("_opens", F.col("visit_start") > previous_max_end + gap)
        .withColumn("_visit", F.count_if("_opens").over(window))
        .groupBy(key, "_visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_visit")
    )
