"""Helpers for comparing Spark results against DuckDB queries over the same tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cabtally.schema import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, in any order and within a float tolerance."""
    with connect(data_dir) as conn:
        expected = conn.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)

    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    dtypes = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, dtypes, strict=True))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=repr)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, float) and (math.isnan(value) or value == 0):
        return repr(value)
    return value


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return got == wanted or (both_floats and math.isclose(got, wanted, rel_tol=1e-12))
