"""Year-to-date window aggregates over rows with ``year`` and ``month`` columns.

The window uses a range frame, so each row's aggregate includes all rows from the same month.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, safe_divide


def _ytd_window(*keys: str) -> WindowSpec:
    window = Window.partitionBy(*keys, "year").orderBy("month")
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def ytd_sum(value: ColumnOrName, *keys: str) -> Column:
    return F.sum(value).over(_ytd_window(*keys))


def ytd_mean(value: ColumnOrName, *keys: str) -> Column:
    return F.avg(value).over(_ytd_window(*keys))


def ytd_ratio(numerator: ColumnOrName, denominator: ColumnOrName, *keys: str) -> Column:
    """Compute the ratio of two year-to-date sums, not the mean of the monthly ratios."""
    return safe_divide(ytd_sum(numerator, *keys), ytd_sum(denominator, *keys))
