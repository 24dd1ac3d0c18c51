"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        return sort_rows(map(tuple, table.collect()))
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` has the same columns and rows as the result of a SQL query."""
    expected = connection.sql(sql)
    assert actual.column_names == list(expected.columns)
    assert_rows_equal(actual, expected.fetchall())
