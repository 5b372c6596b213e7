"""Helpers for comparing results with each other and with the cross-check SQL."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa

from sectorcast.crosscheck import build_crosscheck_sql


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Floats are compared with a tolerance to allow for rounding error.
    """
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result),
            key=_row_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, query_name, excluded_columns=()):
    """Assert that the schema and rows match a cross-check query, and return the row count.

    ``excluded_columns`` are dropped from ``result_df`` before the comparison.
    """
    actual = result_df.drop(*excluded_columns).toArrow()
    expected = run_duckdb_query(data_dir, build_crosscheck_sql(query_name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return len(actual)


def format_rows(result, *columns):
    """Format each row as a line of text, preserving order and optionally selecting ``columns``."""
    rows = collect_rows(result.select(*columns) if columns else result)
    return [
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    ]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()
