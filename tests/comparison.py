"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quotelytics.plans.statements import load_statement
from quotelytics.sources.datasets import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def query_statement(name: str, expressions: str, data_dir: str) -> list[tuple]:
    """Select ``expressions`` from the result of the SQL statement ``name``."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT {expressions} FROM ({load_statement(name)})"
        ).fetchall()


def get_statement_columns(name: str, data_dir: str) -> list[str]:
    """Return the output column names of the SQL statement ``name``."""
    with connect(data_dir) as connection:
        return connection.sql(load_statement(name)).columns


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL statement ``name``; return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_statement(name))
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    """Sort on non-float values first so rounding can't reorder rows that differ elsewhere."""
    exact = [
        (value is None, value)
        for value in row
        if value is None or type(value) is not float
    ]
    return [
        repr(exact),
        [value for value in row if type(value) is float and not math.isnan(value)],
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
