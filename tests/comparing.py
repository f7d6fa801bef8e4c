"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from undertone.sources.tables import SCHEMAS


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in _to_arrow(result).columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row!r}, wanted {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as the output of a DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
