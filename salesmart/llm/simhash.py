"""Near-duplicate document detection with SimHash, using exact comparison of fingerprint tiles.

If two fingerprints are within Hamming distance ``radius``, their popcounts differ by at most ``radius``. The same
bound holds for the sum of their per-segment popcount differences. Distinct fingerprints are therefore grouped into
tiles by segment popcounts, and only tiles within that bound are compared. Larger corpora use more segments, so the
number of comparisons per fingerprint grows sublinearly with corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.llm.batches import map_text_bytes
from salesmart.llm.corpus import (
    document_key,
    long_array,
    read_table,
    unique_column_name,
)
from salesmart.operators.components import connected_components
from salesmart.operators.joins import reset_partitioning, join_grouped
from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.sources.scratch import ScratchTable, materialize

_HASH_SEED = 42
_MAX_SEGMENTS = 16
_HASHES_PER_CHUNK = 32768
_ROWS_PER_CHUNK = 32


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` words per shingle, and a maximum Hamming distance of ``radius`` for a match.

    ``tile_size`` is the target maximum number of fingerprints per tile; it does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 4096


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in more than half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text with no words returns 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are never truncated,
    and duplicate rows are preserved. Rows with a null id are clustered too, but ``component_id`` is null only if
    the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(docs, config)
    return clusters.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the smallest id per :func:`cluster_near_duplicates` cluster."""
    key_col = unique_column_name(docs, "document")
    canonical_docs = (
        _assign_clusters(docs, config)
        .filter(F.col("document") == F.col("first"))
        .select(F.col("first").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(canonical_docs, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within the radius.

    Each tile pair emits only a spanning forest, so dense clusters produce few edges.
    """
    segments = _choose_segments(fingerprints.count(), config.tile_size)
    tiles = _build_tiles(fingerprints, segments, config.tile_size)
    offsets = F.explode(long_array(_neighbour_offsets(segments, config.radius)))
    left_tiles = tiles.toDF("home", "visitor", "left").withColumn("shift", offsets)
    is_canonical_pair = (F.col("shift") > 0) | (F.col("visitor") <= F.col("tile"))
    pairs = left_tiles.join(
        tiles.toDF("cell", "tile", "right"),
        (F.col("home") + F.col("shift") == F.col("cell")) & is_canonical_pair,
    )
    # Repartition explicitly: tile pairs are small but expensive to compare, so AQE would put too many in one task.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(fingerprints.sparkSession),
        "home",
        "visitor",
        "cell",
        "tile",
    )
    return repartitioned.mapInArrow(
        partial(_compare_tiles, radius=config.radius), "one long, other long"
    )


def _assign_clusters(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the smallest document key in its cluster (``first``)."""
    fingerprint = map_text_bytes(
        partial(simhash, shingle_words=config.shingle_words), LongType()
    )
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint")),
        "simhashes",
    )
    with ScratchTable(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document")),
        "distinct",
    ) as distinct:
        roots = connected_components(
            find_near_duplicate_edges(distinct.select("fingerprint"), config)
        ).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        canonical_docs = with_roots.groupBy("root").agg(
            F.min("document").alias("first")
        )
        clusters = materialize(
            join_grouped(with_roots, canonical_docs, ["root"]).select(
                "fingerprint", "first"
            ),
            "classes",
        )
    return fingerprints.join(clusters, "fingerprint")


def _choose_segments(num_fingerprints: int, tile_size: int) -> list[range]:
    """Choose the fewest bit segments for which the largest cell fits in one tile, assuming random fingerprints."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        segments = [
            range(64 * i // num_segments, 64 * (i + 1) // num_segments)
            for i in range(num_segments)
        ]
        max_cell_probability = math.prod(
            math.comb(len(bits), len(bits) // 2) / 2 ** len(bits) for bits in segments
        )
        if num_fingerprints * max_cell_probability <= tile_size:
            break
    return segments


def _place_values(segments: list[range]) -> list[int]:
    """Return the place values for encoding a cell id, in which each digit is one segment's popcount."""
    return [(max(map(len, segments)) + 1) ** digit for digit in range(len(segments))]


def _neighbour_offsets(segments: list[range], radius: int) -> list[int]:
    """Return the cell id offsets within ``radius`` bit flips, omitting negative ones, which only reverse the pairs."""
    offsets, place_values = {0}, _place_values(segments)
    for _ in range(radius):
        offsets |= {
            offset + sign * place_value
            for offset in offsets
            for place_value in place_values
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _build_tiles(
    fingerprints: DataFrame, segments: list[range], tile_size: int
) -> DataFrame:
    """Collect fingerprints into arrays by ``cell`` and ``tile``, hash-partitioning oversized cells into several tiles."""

    def popcount(bits: range) -> Column:
        return F.bit_count(
            F.shiftleft(F.shiftrightunsigned("fingerprint", bits.start), 64 - len(bits))
        ).cast("long")

    cell = sum(
        popcount(bits) * place_value
        for bits, place_value in zip(segments, _place_values(segments))
    )
    with_cells = fingerprints.withColumn("cell", cell)
    tile_counts = with_cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    with_tiles = join_grouped(with_cells, tile_counts, ["cell"]).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    return (
        reset_partitioning(with_tiles, ["cell"])
        .groupBy("cell", "tile")
        .agg(F.collect_list("fingerprint"))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            src, dst = _pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if len(src):
                yield pa.record_batch(
                    list(_spanning_forest_edges(src, dst)), names=["one", "other"]
                )


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    match_indices = []
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        diff_bits = (left[start : start + _ROWS_PER_CHUNK, None] ^ right).view(
            np.uint64
        )
        match_indices.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    is_distinct = left[rows] != right[columns]
    return left[rows[is_distinct]], right[columns[is_distinct]]


def _spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the (``src``, ``dst``) edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root = nodes != nodes[roots]
    return nodes[non_root], nodes[roots[non_root]]


def run_simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
