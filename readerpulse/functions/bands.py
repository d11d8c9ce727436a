"""Interquartile bands and Tukey's outlier fences for comparing a value against its history."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, as_column
from readerpulse.functions.rules import first_match

IQR_MULTIPLIER = 1.5


def quartiles(value: ColumnOrName, frequency: Column | int = 1) -> Column:
    """Compute the exact, linearly interpolated 25th and 75th percentiles of a group or window."""
    return F.percentile(value, [0.25, 0.75], frequency)


@dataclass(frozen=True)
class Band:
    """An interquartile range (IQR) and its outlier fences."""

    floor: Column
    ceiling: Column

    @classmethod
    def of(cls, quartile_pair: ColumnOrName) -> "Band":
        """Build a band from a column containing the result of ``quartiles``."""
        pair = as_column(quartile_pair)
        return cls(pair[0], pair[1])

    @property
    def width(self) -> Column:
        return self.ceiling - self.floor

    @property
    def lower_fence(self) -> Column:
        return self.floor - IQR_MULTIPLIER * self.width

    @property
    def upper_fence(self) -> Column:
        return self.ceiling + IQR_MULTIPLIER * self.width

    def movement(self, value: ColumnOrName) -> Column:
        """Classify a value. Fences are inclusive, so a constant series yields ``Outlier +``."""
        value = as_column(value)
        rules = [
            (value >= self.upper_fence, "Outlier +"),
            (value <= self.lower_fence, "Outlier -"),
            (value > self.ceiling, "Above Ceiling"),
            (value < self.floor, "Below Floor"),
        ]
        return first_match(rules, F.lit("Normal"))
