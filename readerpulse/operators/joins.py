"""Join helpers that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import ColumnOrName, hash_salt
from readerpulse.functions.dates import date_array, week_end
from readerpulse.sources.stored import collect_distinct_dates

SKEW_THRESHOLD_ROWS = 1000
ROWS_PER_SALT = 10
MAX_SALTS = 4096
MAX_SKEWED_KEYS = 10_000
FILTER_WORDS = 2**22

FISCAL_MONTH_COLUMNS = ("fiscal_year", "fiscal_month")
FISCAL_WEEK_COLUMNS = (*FISCAL_MONTH_COLUMNS, "fiscal_week")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup that was aggregated by ``keys`` and grows with the data.

    Spark would run this join in the aggregation's stage, where adaptive query execution (AQE)
    can neither see the lookup's final size nor split a hot key. Rebalancing adds a stage
    boundary, so AQE can broadcast the lookup if it is small or else split skewed partitions.
    """
    return facts.join(lookup.hint("rebalance"), keys, how)


def salt_skewed_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join, for use as an additional join key.

    ``key_counts`` has the ``count`` of facts per key. A skewed key gets a number of salts
    proportional to its count. Its facts are salted by hashing ``spread_by``, and its lookup rows
    are replicated for each salt. Other keys get one salt. Only the top ``MAX_SKEWED_KEYS`` keys
    are broadcast, since no other key can hold a significant share of the rows.
    """
    skewed_keys = (
        key_counts.where(F.col("count") > SKEW_THRESHOLD_ROWS)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_SKEWED_KEYS)
        .select(
            *keys, F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
        )
        .toDF(*keys, "_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1)).cast("int")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, F.broadcast(skewed_keys), keys, "left")
        return joined.withColumn("_salt", salt).drop("_salts")

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(facts, hash_salt(num_salts, spread_by)), with_salt(
        lookup, all_salts
    )


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: str | list[str], spread_by: str
) -> DataFrame:
    """Left-join facts to a lookup that can have many rows per key, salting skewed keys.

    AQE detects skew from a join's input sizes, so it misses skew caused only by fan-out.
    """
    keys = [keys] if isinstance(keys, str) else keys
    salted, replicas = salt_skewed_keys(
        facts, lookup, facts.groupBy(*keys).count(), keys, spread_by
    )
    return salted.join(replicas, [*keys, "_salt"], "left").drop("_salt")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key may be in ``keys_df``, without shuffling ``df``.

    A Bloom filter of at most ``FILTER_WORDS`` 64-bit words is broadcast. It has no false
    negatives, but the false positive rate rises beyond roughly ten keys per word.
    """
    return _apply_bloom_filter(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` excludes, without shuffling ``df``."""
    return _apply_bloom_filter(df, keys_df, key, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, hash_salt(64, key, F.lit(seed)))
        for seed in range(3)
    )
    word_index = hash_salt(FILTER_WORDS, key)
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    df: DataFrame, day: str, daily: DataFrame, daily_date_col: str
) -> DataFrame:
    """Join each row to the latest row of ``daily`` dated on or before its ``day``.

    ``daily`` must have one row per date. Its dates are collected into an array literal, bounded
    by the date range. This turns the search into an equi-join and avoids a single-task sort.
    """
    dates = date_array(collect_distinct_dates(daily, daily_date_col))
    latest_date = F.array_max(
        F.filter(dates, lambda candidate: candidate <= F.col(day))
    )
    joined = df.withColumn(daily_date_col, latest_date).join(
        daily, daily_date_col, "left"
    )
    return joined.select(*df.columns, *daily.columns)


def with_fiscal_period(
    df: DataFrame,
    calendar: DataFrame,
    day: ColumnOrName,
    period: Sequence[str] = FISCAL_WEEK_COLUMNS,
) -> DataFrame:
    """Add the fiscal ``period`` columns for each row's week, or nulls if it isn't in the calendar.

    The calendar has one row per day regardless of the fact table's size, so it is broadcast.
    """
    weeks = F.broadcast(calendar.select("fiscal_week_end_date", *period).distinct())
    with_week = df.withColumn("fiscal_week_end_date", week_end(day))
    return with_week.join(weeks, "fiscal_week_end_date", "left").drop(
        "fiscal_week_end_date"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
