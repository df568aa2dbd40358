"""Helpers for comparing query results with expected rows and reference SQL."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples in a canonical order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(map(_plain, column.to_pylist()) for column in table.columns))
    )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and float rounding."""
    actual, expected = collect_sorted_rows(result), _sort_rows(
        tuple(map(_plain, row)) for row in expected
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match the statement's output in DuckDB."""
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list | dict):
        return tuple(map(_plain, value.values() if isinstance(value, dict) else value))
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so rounding cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
