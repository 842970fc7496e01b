"""Comparing results with SQL that DuckDB runs on the same files."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

from tests.support.rows import collect_records


def run_query(folder, sql):
    """Run SQL in which each table of the folder is a view, and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(rows, folder, sql):
    """The same columns and the same rows as often, in any order. Only floating-point values are rounded."""
    actual = _normalize_rows(collect_records(rows))
    expected = _normalize_rows(run_query(folder, sql))
    assert {"surplus": actual - expected, "missing": expected - actual} == {
        "surplus": {},
        "missing": {},
    }


def _normalize_rows(rows):
    def plain(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return round(value, 8) if isinstance(value, float) else value

    return Counter(
        tuple((name, plain(row[name])) for name in sorted(row)) for row in rows
    )
