"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb

from spokewise import sql_statements

STATEMENTS = sql_statements.load()


def run_sql(statement, data_dir):
    """Run a statement in DuckDB on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, query_name, data_dir):
    """Assert that the DataFrame's columns and rows match the named SQL query on ``data_dir``."""
    columns, expected = run_sql(STATEMENTS[query_name], data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Each side may be a DataFrame or an iterable of rows."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows):
    rows = [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]

    def floats_last_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=floats_last_key)


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
