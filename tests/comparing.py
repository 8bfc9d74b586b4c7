"""Assertion helpers for comparing result rows."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order and allowing for floating-point error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_equal, row, expected_row)
        ), f"{row!a} != {expected_row!a}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def read_stored_text(directory):
    """Read all files under ``directory`` into a single string, decoding Parquet files."""
    return "\n".join(
        (
            str(pq.read_table(file, partitioning=None).to_pylist())
            if file.suffix == ".parquet"
            else file.read_bytes().decode(errors="replace")
        )
        for file in Path(directory).rglob("*")
        if file.is_file()
    )
