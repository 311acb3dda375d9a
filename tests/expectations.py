"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ticketmill.definitions import expand_references


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(expand_references(sql)).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    _assert_equal(actual.toArrow(), expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_equal(actual.toArrow(), expected.toArrow())


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(map(tuple, df.collect()), key=nulls_first)


def nulls_first(values: tuple) -> list:
    return [(value is not None, value) for value in values]


def _assert_equal(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(
            _is_close(row[name], expected_row[name]) for name in expected_row
        ), f"{row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _to_sorted_rows(table: pyarrow.Table) -> list[dict]:
    sort_cols = [
        field.name
        for field in table.schema
        if not pyarrow.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in sort_cols])
    )


def _is_close(actual: object, expected: object) -> bool:
    """Compare values, allowing a tolerance for floats because summation order affects rounding."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
