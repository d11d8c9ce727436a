"""Reporting periods derived from a run date."""

from calendar import MONDAY, SUNDAY
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName

HISTORY_WEEKS = 13
LOOKBACK_DAYS = 7 * HISTORY_WEEKS


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. None means unbounded."""

    first: date | None
    last: date | None

    @classmethod
    def ending_on(cls, end_date: date, days: int = LOOKBACK_DAYS) -> "Period":
        return cls(end_date - timedelta(days - 1), end_date)

    @classmethod
    def before(cls, run_date: date, days: int = LOOKBACK_DAYS) -> "Period":
        """Return the lookback period ending the day before the run date."""
        return cls.ending_on(yesterday(run_date), days)

    @classmethod
    def month_before(cls, run_date: date) -> "Period":
        """Return the previous calendar month relative to the run date."""
        month_end = yesterday(run_date.replace(day=1))
        return cls(month_end.replace(day=1), month_end)

    @classmethod
    def fiscal_years(cls, start_year: int, end_year: int) -> "Period":
        """Return the calendar years, padded to fully cover their first and last weeks."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31)).widened(6)

    def widened(self, days: int) -> "Period":
        margin = timedelta(days)
        return Period(
            self.first and self.first - margin, self.last and self.last + margin
        )

    def week_ends(self) -> "Period":
        """Extend the period to include the week-ending Sunday of every week it overlaps."""
        return Period(self.first, self.widened(6).last)

    def month_starts(self) -> "Period":
        """Extend the period to include the first day of every month it overlaps."""
        return Period(self.first and self.first.replace(day=1), self.last)

    def select(self, days: Iterable[date]) -> list[date]:
        return [day for day in days if (self.first or day) <= day <= (self.last or day)]

    def contains(self, day: ColumnOrName) -> Column:
        """Build a range filter on a date or timestamp that supports predicate pushdown."""
        day = F.to_date(day)
        start_filter = day.isNotNull() if self.first is None else day >= self.first
        return start_filter if self.last is None else start_filter & (day <= self.last)

    def sundays(self) -> list[date]:
        """List the Sundays in the period. Both bounds must be set."""
        first_offset = (SUNDAY - self.first.weekday()) % 7
        offsets = range(first_offset, (self.last - self.first).days + 1, 7)
        return [self.first + timedelta(offset) for offset in offsets]


def yesterday(run_date: date) -> date:
    return run_date - timedelta(1)


def follows_complete_week(run_date: date) -> bool:
    """Check whether the run date is a Monday, the only day weekly reports are published."""
    return run_date.weekday() == MONDAY


def last_complete_week(run_date: date) -> date:
    """Return the latest Sunday before the run date."""
    return run_date - timedelta(run_date.weekday() + 1)
