"""Helpers for order-insensitive table comparison and for running the cross-check SQL."""

import csv
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeline import crosscheck

TABLES = ("roof_files", "partner_files", "roof_models", "roof_updates")


def run_sql(data_dir: str, statement: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the cross-check views and return the sorted rows."""
    return to_sorted_tuples(run_sql(data_dir, crosscheck.prepend_views(statement)))


def read_csv_rows(table_dir: Path) -> list[dict[str, str]]:
    """Read all part files of a CSV table with Python's `csv` module."""
    rows = []
    for part_path in sorted(table_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns and then by float columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, v) for v, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_key, [
            _rounded_sort_key(v) for v, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def _rounded_sort_key(value: float | None) -> tuple:
    if value is None or math.isnan(value):
        return (1 if value is None else 2, 0.0)
    return (0, float(f"{value:.7g}"))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
