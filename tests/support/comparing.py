"""Order-insensitive comparison of Spark rows with rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Row = dict[str, object]
Rows = DataFrame | Iterable[Row]


def collect_rows(result: DataFrame | pa.Table) -> list[Row]:
    """Collect rows as dicts with naive UTC timestamps, regardless of session or host time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def run_duckdb_query(sql: str, data_dir: str) -> list[Row]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that values and types match in any row order, with a small tolerance for doubles."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return {
            name: _normalize_value(field_value) for name, field_value in value.items()
        }
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: Row) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value:.9g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
