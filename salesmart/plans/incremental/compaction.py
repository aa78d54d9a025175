"""Fact table compaction: merge pending patches and compact the small files left by appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.parallelism import map_concurrently
from salesmart.schemas import FACT, MONTH_PARTITION
from salesmart.sources.scratch import materialize
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def month_files(warehouse: Warehouse) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per fact month partition, using only file metadata."""
    files = (
        warehouse.read(FACT.name)
        .select(MONTH_PARTITION, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(MONTH_PARTITION).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_fact(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact month partitions with more files than their size requires, and report file counts per partition.

    Each partition switches to its new files atomically, so a retry only compacts the remaining partitions.
    """
    StoredFact(warehouse).fold_patches()
    stats_before = materialize(month_files(warehouse), "month_files")
    target_file_count = F.ceil(F.col("bytes") / target_bytes)
    to_compact = (
        stats_before.filter(F.col("files") > target_file_count)
        .select(MONTH_PARTITION, target_file_count)
        .collect()
    )
    map_concurrently(
        warehouse.spark,
        lambda row: warehouse.merge_files(FACT.name, MONTH_PARTITION, *row),
        to_compact,
    )
    stats_after = month_files(warehouse).select(
        MONTH_PARTITION, F.col("files").alias("files_after")
    )
    report = stats_before.toDF(MONTH_PARTITION, "files_before", "bytes_before").join(
        stats_after, MONTH_PARTITION
    )
    return report.select(MONTH_PARTITION, "files_before", "files_after", "bytes_before")
