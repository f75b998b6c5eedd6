"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickertone.sources.inputs import INPUT_SCHEMAS, input_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return all rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats with a tolerance of 1e-9."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual_df: DataFrame,
    data_dir: str,
    sql: str,
    ordered: bool = False,
    allow_empty: bool = False,
) -> None:
    """Assert that the column names, types and rows match those of the reference query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert (
        expected_rows or allow_empty
    ), "the statement returns no rows, so the comparison would prove nothing"
    assert_same_rows(actual_df.collect(), expected_rows, ordered)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]
