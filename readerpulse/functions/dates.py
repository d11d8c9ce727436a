"""Calendar expressions. Weeks run from Monday to Sunday and are identified by their end date.

All expressions are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, as_column

# Year-over-year comparisons use a 52-week offset to keep weekdays aligned.
WEEKS_PER_YEAR = 52
DAYS_IN_52_WEEKS = 7 * WEEKS_PER_YEAR


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday on or after a date or timestamp."""
    return F.date_add(F.trunc(F.to_date(day), "week"), 6)


def week_number(day: ColumnOrName) -> Column:
    """Return the epoch week index, which increments each Monday and does not reset yearly."""
    return F.floor((F.unix_date(day) + 3) / 7)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(day), "month")


def year_and_month(day: ColumnOrName) -> list[Column]:
    """Extract the calendar ``year`` and ``month``, cast to match the fiscal calendar schema."""
    return [
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
    ]


def month_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if either part is null or out of range."""
    year, month = as_column(year), as_column(month)
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build a constant date array, passed to Spark as a single literal regardless of length."""
    date_strings = F.split(F.lit(",".join(map(str, dates))), ",")
    return F.array_remove(date_strings, "").cast("array<date>")


def is_in_dates(day: str, dates: Iterable[date]) -> Column:
    """Check membership in ``dates``. Avoids ``isin``, which is slow to build for hundreds."""
    date_literals = ", ".join(f"DATE '{value}'" for value in dates)
    return F.expr(f"`{day}` IN ({date_literals})") if date_literals else F.lit(False)


def moment(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, matching the timestamp type of the source tables."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including fractions, between two ``timestamp_ntz`` values.

    ``timestampdiff`` would interpret them in the session time zone and be affected by DST.
    """
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window. ``duration`` must be whole seconds."""
    seconds = (as_column(timestamp) - moment(datetime.min)).cast("long")
    return F.floor(seconds / duration.total_seconds())
