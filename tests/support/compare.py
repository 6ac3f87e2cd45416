"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from datetime import datetime, timezone

import duckdb

from filewharf.sources.tables import SCHEMAS


def run_sql(sql, tables_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples of normalized values."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(result, expected):
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(result, sql, tables_dir):
    expected = run_sql(sql, tables_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def read_files_recursively(root):
    """Return the contents of every file under `root`, keyed by relative path with a leading slash."""
    return {
        f"/{path.relative_to(root)}": path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return round(value, 9) if isinstance(value, float) else value
