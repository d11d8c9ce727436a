"""Helpers for comparing Spark results with DuckDB query results."""

from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from readerpulse.definitions import load_sql_definition

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_definition_rows(data_dir: str, name: str) -> list[tuple]:
    return fetch_sql_rows(data_dir, load_sql_definition(name))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as a sorted list of tuples, with nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_key = [
            (0, 0) if isinstance(v, float) or v is None else (1, v) for v in row
        ]
        return non_float_key, [
            (1, round(v, 6)) if isinstance(v, float) else (0, 0) for v in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    for found_row, expected_row in zip(_sort_rows(found), _sort_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        expected_dtypes = list(
            zip(
                result.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def assert_matches_definition(df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(df, data_dir, load_sql_definition(name))
