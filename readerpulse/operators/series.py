"""Transformations for time series with one row per key and period.

Series length is bounded by the date range, so each key's window partition stays small
regardless of traffic volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, safe_divide
from readerpulse.functions.periods import HISTORY_WEEKS
from readerpulse.sources.workspace import materialize


def with_period_change(
    series: DataFrame, keys: Sequence[str], order: str, value: str
) -> DataFrame:
    """Add the ``previous`` row's value, the ``change`` from it and the ``relative_change``.

    The previous row is determined by ``order``, regardless of any missing periods in between.
    """
    previous = F.lag(value).over(Window.partitionBy(*keys).orderBy(order))
    changes = {
        "change": F.col(value) - F.col("previous"),
        "relative_change": safe_divide(value, "previous") - 1,
    }
    return series.withColumn("previous", previous).withColumns(changes)


def with_row_bounds(
    series: DataFrame, keys: Sequence[str], order: str, length: int = HISTORY_WEEKS
) -> DataFrame:
    """Add the 1-based row number, ``row_end``, and the ``row_start`` of its trailing window.

    Early in a series ``row_start`` is zero or negative.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("long")
    )
    return series.withColumns(
        {"row_start": row_number - (length - 1), "row_end": row_number}
    )


def with_trailing_history(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    carried: Sequence[Column],
    length: int = HISTORY_WEEKS,
) -> DataFrame:
    """Pair each row with the ``carried`` columns of every row in its trailing window.

    The window includes the current row. It replaces a range self-join, so the series is
    computed only once.
    """
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - length, 0)
    with_history = series.withColumn(
        "_history", F.collect_list(F.struct(*carried)).over(window)
    )
    return with_history.select(*series.columns, F.inline("_history"))


def trailing_days_window(
    keys: Sequence[ColumnOrName], day: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a per-key window from ``max_lag`` to ``min_lag`` days before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(day))
        .rangeBetween(-max_lag, -min_lag)
    )


def history_weeks_window(keys: Sequence[ColumnOrName], day: str) -> WindowSpec:
    """Return a window over a weekly series' 13 calendar weeks ending at the current row."""
    return trailing_days_window(keys, day, 7 * (HISTORY_WEEKS - 1))


def lag_by_days(value: str, keys: Sequence[str], day: str, days: int) -> Column:
    """Return the value exactly ``days`` days earlier, or null if that date has no row."""
    return F.max(value).over(trailing_days_window(keys, day, days, days))


def build_date_spine(df: DataFrame, day: str, step_days: int = 1) -> DataFrame:
    """Generate dates from the minimum to the maximum ``day`` at intervals of ``step_days``."""
    epoch_days = F.sequence(
        F.unix_date(F.min(day)), F.unix_date(F.max(day)), F.lit(step_days)
    )
    spine = df.agg(epoch_days.alias("numbers")).select(
        F.explode("numbers").alias("number")
    )
    return spine.select(F.date_from_unix_date("number").alias(day))


def fill_missing_periods(
    counts: DataFrame, day: str, active_col: str, step_days: int = 1
) -> DataFrame:
    """Return one row per period, from the first to the last with a positive ``active_col``.

    ``counts`` must be a single series. Missing periods are filled with zeros.
    """
    counts = materialize(counts)
    spine = build_date_spine(counts.where(F.col(active_col) > 0), day, step_days)
    return spine.join(counts, day, "left").fillna(0)


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    step_days: int = 1,
    until: date | None = None,
) -> DataFrame:
    """Fill missing periods with zeros for each key, starting from its first row.

    Each series ends at its last row, or extends to ``until`` if given. The input must have no
    rows after ``until``.
    """
    next_date = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    fill_end = F.coalesce(F.date_sub(next_date, step_days), F.lit(until), day)
    offset = F.col("_offset")
    return (
        counts.withColumn("_days", F.datediff(fill_end, day))
        .withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), "_days", F.lit(step_days)))
        )
        .select(
            *keys,
            F.date_add(day, offset).alias(day),
            F.when(offset == 0, F.col(value)).otherwise(0).alias(value),
        )
    )
