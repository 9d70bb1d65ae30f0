"""Helpers for running SQL against a data directory and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    def normalize(value):
        if isinstance(value, list):
            return [normalize(item) for item in value]
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, repr([normalize(value) for value in row])


def _is_close(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(
        actual_df.collect(), (row.values() for row in expected.to_pylist())
    )
