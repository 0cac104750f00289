"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(folder: Path):
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for file in folder.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {file.stem} AS FROM '{file / '*.parquet' if file.is_dir() else file}'"
        )
    return connection


def run_query(folder: Path, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows, sorted deterministically by value."""
    return _sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = rows(df), _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: Path, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    connection = connect_duckdb(folder)
    schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in schema
    ]
    assert_rows_equal(df, connection.sql(sql).fetchall())


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(unsorted_rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, unsorted_rows), key=sort_key)
