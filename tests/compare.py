"""Helpers for comparing a DataFrame with DuckDB results over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.schemas import SOURCE_TABLES


def run_sql(query: str, source_dir: Path | str) -> pa.Table:
    """Run ``query`` in DuckDB with the source tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, comparing float columns last so rounding errors do not affect the order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    sort_indices = sorted(
        range(arrow_table.num_columns),
        key=lambda i: pa.types.is_floating(arrow_table.schema[i].type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, source_dir: Path | str) -> None:
    """Assert that ``actual`` matches the result of running ``query`` on the source tables in ``source_dir``."""
    assert_same_rows(actual, run_sql(query, source_dir))
