"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    differences = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (got, wanted): {differences[0]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_row_sort_key,
    )


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    # Use floats only as tie-breakers, so rounding errors cannot reorder rows.
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
