"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_part",
    "_source",
    "_document",
    "_digest",
    "node",
    "line",
    "first",
    "count",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\x00",
    "Ünï çödé 😀 日本語 e\u0301",
    "tab\tand\r\nbreak\x0b\x0c\x1c\u00a0end",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given column names and types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding each conflicting column set to its own name."""
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the conflicting columns added by :func:`documents` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
