"""Corpus table loading and column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def utf8_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id,
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def apply_preserving_columns(
    docs: DataFrame,
    added_cols: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` to ``docs`` and drop its ``added_cols``, preserving input columns with the same names."""
    temp_names = {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in added_cols
    }
    result = operator(docs.withColumnsRenamed(temp_names)).drop(*added_cols)
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def search_sorted(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` less than ``key`` using binary search. Returns 0 for a null key."""
    bounds = long_array(boundaries)

    def make_state(value: Column, index: Column) -> Column:
        return F.struct(value.alias("key"), index.alias("passed"))

    def advance(acc: Column, step: Column) -> Column:
        return make_state(
            acc.key,
            acc.passed
            + F.when(F.get(bounds, acc.passed + step - 1) < acc.key, step).otherwise(0),
        )

    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length() or 1))]
    )
    return F.aggregate(
        steps, make_state(key, F.lit(0)), advance, lambda acc: acc.passed
    )
