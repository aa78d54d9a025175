"""Split a corpus into shards of roughly equal byte size using histogram sort.

Documents are ordered by a hash key. To find the split points, each round computes an exact histogram of bytes
between candidate keys across all partitions, then adds candidates to the bins with unresolved splits. These rounds
read only keys and sizes; the texts are shuffled once, after the split points are known.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.corpus import (
    search_sorted,
    long_array,
    read_table,
    unique_column_name,
    utf8_bytes,
)
from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.sources.scratch import ScratchTable

RECORD_OVERHEAD = 16

# Number of low key bits taken from the id hash. The high bits hash the text, so identical texts sort together.
_ID_BITS = 24


class _HistogramBin(NamedTuple):
    """Statistics for the documents between two adjacent candidate keys."""

    low: int
    high: int
    size: int
    rows: int
    heaviest: int


class SplitPoint(NamedTuple):
    """A partition boundary, given by the last key and the number of documents before it."""

    key: int
    rows_before: int


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 16
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot`` (consecutive position in the shard, from 0) to ``docs``.

    A document's size is its UTF-8 byte length plus 16; null text is treated as empty. Each shard boundary deviates
    from its ideal position by at most ``tolerance`` times the shard size, or by half the largest document, since
    documents are never split. Identical texts share a shard unless that would violate this bound. Rows with the
    same id and text always share a shard, in separate slots. Null ids are treated like any other id. Some shards
    are empty if there are too few documents, or none.

    If the session has more shuffle partitions than shards, each shard is sorted across several partitions, so task
    size is independent of shard size. ``probes`` is the number of candidate keys per split point in each round.
    """
    if shards < 1 or probes < 2:
        raise ValueError("there must be at least one shard and two probes")
    partitions_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // shards)
    num_partitions = shards * partitions_per_shard
    size = F.length(utf8_bytes()).cast("long") + RECORD_OVERHEAD
    with ScratchTable(
        docs.select(_sort_key().alias("key"), size.alias("size")), "shard_keys"
    ) as key_sizes:
        split_points = find_split_points(
            key_sizes, num_partitions, tolerance / shards, probes
        )

    row_offsets = [0, *(split.rows_before for split in split_points)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    keyed = docs.withColumn(key_col, _sort_key())
    assigned = keyed.withColumn(
        partition_col,
        search_sorted(F.col(key_col), [split.key for split in split_points]),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id")
        )
        - 1
    )
    columns = {
        "size": size,
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": F.get(long_array(slot_offsets), partition_col) + row_index,
    }
    return (
        assigned.repartitionById(num_partitions, partition_col)
        .withColumns(columns)
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir``, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_split_points(
    key_sizes: DataFrame, num_partitions: int, tolerance: float, probes: int
) -> list[SplitPoint]:
    """Find split points that partition (``key``, ``size``) rows evenly by size, within ``tolerance`` of the total.

    Each round collects at most ``num_partitions * (probes + 2)`` histogram bins, regardless of the row count.
    """
    candidates = _evenly_spaced_keys(-(1 << 63), (1 << 63) - 1, num_partitions * probes)
    while bins := _histogram(key_sizes, sorted(candidates)):
        byte_offsets = [0, *accumulate(hist_bin.size for hist_bin in bins)]
        row_offsets = [0, *accumulate(hist_bin.rows for hist_bin in bins)]
        boundary_keys = [bins[0].low - 1, *(hist_bin.high for hist_bin in bins)]
        total_size, max_doc_size = byte_offsets[-1], max(
            hist_bin.heaviest for hist_bin in bins
        )
        split_points = []
        candidates = set()
        unresolved_splits = Counter()
        for target in (
            total_size * i / num_partitions for i in range(1, num_partitions)
        ):
            bin_index = bisect_right(byte_offsets, target) - 1
            deviation, edge = min(
                (abs(byte_offsets[edge] - target), edge)
                for edge in (bin_index, bin_index + 1)
            )
            split_points.append(SplitPoint(boundary_keys[edge], row_offsets[edge]))
            candidates.update(boundary_keys[bin_index : bin_index + 2])
            if deviation > tolerance * total_size and _should_split(
                bins[bin_index], deviation, max_doc_size
            ):
                unresolved_splits[bins[bin_index]] += 1
        if not unresolved_splits:
            return split_points
        for hist_bin, num_splits in unresolved_splits.items():
            candidates |= _evenly_spaced_keys(
                hist_bin.low, hist_bin.high, num_splits * probes
            )
    return []


def _sort_key() -> Column:
    text_bits = F.shiftleft(F.shiftright(F.xxhash64(utf8_bytes()), _ID_BITS), _ID_BITS)
    # Always set the lowest bit to leave room for a split point below the smallest key.
    return text_bits.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    ).bitwiseOR(1)


def _evenly_spaced_keys(low: int, high: int, steps: int) -> set[int]:
    return {low + (high - low) * step // steps for step in range(1, steps)}


def _histogram(key_sizes: DataFrame, candidates: list[int]) -> list[_HistogramBin]:
    by_bin = key_sizes.groupBy(search_sorted(F.col("key"), candidates).alias("range"))
    bin_stats = by_bin.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bin_stats.collect())


def _should_split(hist_bin: _HistogramBin, deviation: float, max_doc_size: int) -> bool:
    """Return whether to split a bin. Identical texts are split only if ``deviation`` exceeds half of ``max_doc_size``."""
    is_single_text = hist_bin.low >> _ID_BITS == hist_bin.high >> _ID_BITS
    return hist_bin.low < hist_bin.high and (
        not is_single_text or 2 * deviation > max_doc_size
    )


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a slot in one of 40 shards of roughly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
