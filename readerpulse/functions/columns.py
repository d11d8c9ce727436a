"""Null handling, ordering and arithmetic shared by all jobs."""

import re
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TYPE = "decimal(28,2)"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def matches_like(text: ColumnOrName, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern. Escape sequences are not supported.

    Spark evaluates patterns containing ``_`` as regular expressions, which is slow on long URLs.
    Prefiltering on the pattern's longest literal substring skips the regex for nearly all rows.
    """
    longest_literal = max(re.split("[%_]", pattern), key=len)
    return as_column(text).contains(longest_literal) & as_column(text).like(pattern)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(column: ColumnOrName) -> Column:
    """Sum a column, treating nulls as zero."""
    return F.zeroifnull(F.sum(column))


def min_struct(*names: str, nulls_last: bool = False) -> Column:
    """Return a struct of the ``names`` columns from the group's first row when ordered by them.

    This uses map-side partial aggregation, so unlike a ranking window it never sorts a
    whole group in one task.
    """
    fields = []
    for name in names:
        if nulls_last:
            fields.append(F.isnull(name).alias(f"{name}_is_null"))
        fields.append(F.col(name))
    return F.min(F.struct(*fields))


def max_struct(*names: str) -> Column:
    """Return the group's maximum struct of ``names``, compared in order. Nulls sort first."""
    return F.max(F.struct(*names))


def hash_salt(num_buckets: int | Column, *columns: ColumnOrName) -> Column:
    """Compute a salt in ``[0, num_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
