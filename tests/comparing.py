"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhall.sources.dataset import TABLE_SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def open_in_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table of the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return sort_rows(
        (frame.select(*columns) if columns else frame).collect(), assume_utc=False
    )


def sort_rows(rows, assume_utc: bool = True) -> list[tuple]:
    """Return sorted tuples, nulls first, with UTC timestamps. Spark returns local time, while DuckDB returns UTC."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=UTC) if assume_utc else value.astimezone(UTC)
        return value

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [str(value) for value in non_floats], [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize, row)) for row in rows), key=sort_key)


def assert_rows_equal(frame: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = rows_of(frame)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    frame: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connection.sql(query)
    assert frame.columns == expected.columns
    actual_types = [
        _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in frame.dtypes
    ]
    assert actual_types == [str(dtype) for dtype in expected.types]
    assert_rows_equal(frame, expected.fetchall())


def parse_strict_json_object(text: str | None) -> dict | None:
    """Parse the text as a single JSON object, returning None if it is not one or has duplicate keys."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a field name comes twice")
        return dict(pairs)

    try:
        value = json.loads(text or "", object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_equals(text: str, expected: dict) -> bool:
    """Return whether the JSON text has exactly the expected fields, treating 1, 1.0 and true as distinct."""
    return json.dumps(parse_strict_json_object(text), sort_keys=True) == json.dumps(
        expected, sort_keys=True
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
