"""Order-insensitive comparison of DataFrames against expected rows or DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Unrounded statistics may differ by floating-point error. All other columns, including monetary
# amounts, must match exactly.
INEXACT_COLUMNS = {
    "adjusted_revenue",
    "avg_temp_max_c",
    "centre_c",
    "clean_slope",
    "correlation",
    "expected_revenue",
    "factor_per_degree",
    "growth_factor",
    "probability",
    "score",
    "slope",
    "slope_error",
    "temp_max_c",
    "upper_edge_c",
}

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch(source_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_rows_equal(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `frame` has exactly the expected rows, including duplicates, in any order."""
    inexact_flags = [name in INEXACT_COLUMNS for name in frame.columns]

    def sort_key(row: Sequence) -> list:
        cells = sorted(zip(inexact_flags, row), key=lambda cell: cell[0])
        return [(value is None, 0 if value is None else value) for _, value in cells]

    def values_match(left, right, is_inexact: bool) -> bool:
        if is_inexact and left is not None and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sorted(rows_of(frame), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row)
            assert all(
                map(values_match, actual_row, expected_row, inexact_flags)
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(frame: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that `frame` matches the schema and rows of a DuckDB query on the source tables."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert frame.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(frame, expected.fetchall())
