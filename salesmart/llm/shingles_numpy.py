"""NumPy implementation of the character-level line matching steps, run over Arrow batches.

Equivalent to :mod:`salesmart.llm.shingles_sql` and much faster, but requires Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import split_batches
from salesmart.llm.minhash import SKETCH_COLUMNS, LineMatchConfig, passes_sketch_filter

# Small enough for each chunk's arrays to fit in the CPU cache.
_PIECE_BYTES = 96 * 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def band_buckets(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Compute each node's row count (``copies``) and LSH band ``buckets`` from (``node``, ``line``) rows."""
    band_cols = [f"band_{band}" for band in range(config.bands)]
    num_bins = config.bands * config.rows
    rng = np.random.default_rng(config.seed)
    probe_order = np.array(
        [[bin_index, *rng.permutation(num_bins)] for bin_index in range(num_bins)]
    )
    weights = rng.integers(1 << 62, size=(config.bands, config.rows)) * 2 + 1

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                _minhash_signatures(chunk.to_pylist(), config, probe_order)
                for chunk in split_batches([batch["line"]], _PIECE_BYTES)
            ]
            buckets = (
                np.concatenate(signatures).reshape(-1, *weights.shape) * weights
            ).sum(axis=2)
            yield pa.record_batch(
                [batch["node"], *buckets.T], names=["node", *band_cols]
            )

    bucketed = lines.select("node", "line").mapInArrow(
        compute_buckets, _long_columns_ddl("node", *band_cols)
    )
    return bucketed.groupBy("node").agg(
        F.count("*").alias("copies"), F.array(*map(F.min, band_cols)).alias("buckets")
    )


def with_sketches(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each ``node`` and ``line`` with its distinct shingle count (``size``) and parity bitmap sketch."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lines in split_batches([batch["line"]], _PIECE_BYTES):
                for shingles in _distinct_shingles(
                    lines.to_pylist(), config, lines_per_set=1
                ):
                    bin_counts = np.bincount(
                        shingles.view(np.int64) % (64 * len(SKETCH_COLUMNS)),
                        minlength=64 * len(SKETCH_COLUMNS),
                    )
                    rows.append(
                        np.append(
                            len(shingles), np.packbits(bin_counts & 1).view(np.int64)
                        )
                    )
            yield pa.record_batch(
                [*batch.columns, *np.array(rows).T],
                names=["line", "node", "size", *SKETCH_COLUMNS],
            )

    return texts.select("line", "node").mapInArrow(
        compute_sketches,
        f"line string, {_long_columns_ddl('node', 'size', *SKETCH_COLUMNS)}",
    )


def matching_pairs(pairs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return ``node`` and ``other_node`` for the sketched line ``pairs`` that meet the Jaccard similarity threshold."""

    def compute_union_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _PIECE_BYTES):
            paired_lines = [
                line
                for pair in zip(
                    chunk["line"].to_pylist(), chunk["other_line"].to_pylist()
                )
                for line in pair
            ]
            union_sizes = [
                len(shingles)
                for shingles in _distinct_shingles(
                    paired_lines, config, lines_per_set=2
                )
            ]
            yield chunk.drop_columns(["line", "other_line"]).append_column(
                "united", pa.array(union_sizes)
            )

    size_sum = (F.col("size") + F.col("other_size")).alias("sizes")
    candidates = pairs.filter(passes_sketch_filter(config)).select(
        "line", "other_line", "node", "other_node", size_sum
    )
    pair_sizes = candidates.mapInArrow(
        compute_union_sizes, _long_columns_ddl("node", "other_node", "sizes", "united")
    )
    is_similar = config.reached_by(F.col("sizes") - F.col("united"), F.col("united"))
    return pair_sizes.filter(is_similar).select("node", "other_node")


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _shingle_hashes(
    lines: list[str], config: LineMatchConfig, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in line order, and the shingle count of each line."""
    # Lines never contain a newline, so padding a short line with newlines cannot collide with a regular shingle.
    padded = [line.ljust(config.shingle, "\n") for line in lines]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        kind, copy=False
    )
    hashes = np.zeros(len(code_points), kind)
    for offset in range(config.shingle):
        hashes[: len(code_points) - offset] += code_points[offset:]
        hashes *= _MULTIPLIER.astype(kind)
    hashes ^= hashes >> 4 * hashes.itemsize
    lengths = np.array([len(line) for line in padded])
    valid_mask = np.ones(len(code_points), bool)
    valid_mask[lengths.cumsum()[:, None] - np.arange(1, config.shingle)] = False
    return hashes[valid_mask], lengths - config.shingle + 1


def _minhash_signatures(
    lines: list[str], config: LineMatchConfig, probe_order: np.ndarray
) -> np.ndarray:
    """Compute MinHash signatures with one-permutation hashing (Li, Owen and Zhang, 2012).

    Each shingle hashes to one bin. Empty bins take the minimum of the first non-empty bin in their ``probe_order``.
    """
    hashes, counts = _shingle_hashes(lines, config, np.uint32)
    empty = np.iinfo(np.uint32).max
    min_hashes = np.full(len(lines) * len(probe_order), empty, np.uint32)
    bin_offsets = np.repeat(np.arange(0, len(min_hashes), len(probe_order)), counts)
    np.minimum.at(
        min_hashes, bin_offsets + ((hashes & 0xFFFF) * len(probe_order) >> 16), hashes
    )
    signatures = min_hashes.reshape(len(lines), -1).astype(np.int64)
    line_indices, bin_indices = np.nonzero(signatures == empty)
    candidates = signatures[line_indices[:, None], probe_order[bin_indices]]
    signatures[line_indices, bin_indices] = candidates[
        np.arange(len(candidates)), (candidates != empty).argmax(axis=1)
    ]
    return signatures


def _distinct_shingles(
    lines: list[str], config: LineMatchConfig, lines_per_set: int
) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each group of ``lines_per_set`` consecutive lines."""
    hashes, counts = _shingle_hashes(lines, config, np.uint64)
    for start, end in pairwise([0, *counts.cumsum().tolist()][::lines_per_set]):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
