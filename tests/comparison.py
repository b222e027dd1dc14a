"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schema and rows match the query result, ignoring row order and float rounding."""
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match, as described in ``assert_matches_sql``."""
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalized_schema(table: pa.Table) -> list[tuple]:
    def normalize_type(dtype: pa.DataType):
        if pa.types.is_list(dtype):
            return [dtype.value_type]
        return (
            ("timestamp", dtype.tz is not None)
            if pa.types.is_timestamp(dtype)
            else dtype
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_utc(value):
        is_tz_aware = isinstance(value, dt.datetime) and value.tzinfo
        return value.astimezone(dt.timezone.utc) if is_tz_aware else value

    rows = [tuple(map(to_utc, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
