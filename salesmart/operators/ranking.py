"""Sorting, row numbering and top-N helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def order_by_measure(measure: str, label: str, ascending: bool = False) -> list[Column]:
    """Return a chart's sort order: by ``measure`` with nulls last, breaking ties by ``label`` ascending."""
    return [
        F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure),
        F.asc(label),
    ]


def numbered(df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the 1-based row number within each group of ``by``, sorted by ``order_by``.

    Each group is processed in a single task, so use this only for small groups such as titles, shippers or
    months. For groups that grow with the data, use :class:`salesmart.operators.ordered.BlockWindow`.
    """
    return df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Groups may be of any size: Spark applies the row number limit both before and after the shuffle, so each
    task shuffles at most ``limit`` rows per group.
    """
    return numbered(df, order_by, by).filter(F.col("position") <= limit)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_per_group(df, by, order_by, 1).drop("position")
