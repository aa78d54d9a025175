"""Spark SQL implementation of the character-level line matching steps, using only built-in functions."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.corpus import bind_once
from salesmart.llm.minhash import (
    SKETCH_COLUMNS,
    LineMatchConfig,
    hash_shingles,
    passes_sketch_filter,
)

# Process several shingles per row, because updating an aggregate costs far more than comparing numbers. Both counts
# are powers of two so that positions can be computed with a bitwise OR, avoiding the overflow check on addition.
_SHINGLES_PER_ROW = 16
_FLIPS_PER_ROW = 8

# Substring search is O(n * m) in the two line lengths, so longer lines are compared as sets.
_MAX_SEARCH_LENGTH = 2000
_SHINGLES_PER_SEARCH = 12


def band_buckets(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Compute each node's row count (``copies``) and LSH band ``buckets`` from (``node``, ``line``) rows."""
    # With two bytes per character, shingles can be sliced at known offsets; UTF-8 would require a linear scan.
    encoded = lines.select(
        "node", F.coalesce(F.encode("line", "UTF-16BE"), F.lit(b"")).alias("units")
    )
    shingle_bytes = 2 * config.shingle
    with_last_offset = encoded.selectExpr(
        "*", f"greatest(length(units) - {shingle_bytes - 1}, 1) AS last"
    )
    blocks = with_last_offset.selectExpr(
        "*", f"explode(sequence(1, last, {2 * _SHINGLES_PER_ROW})) AS offset"
    )
    hashes = {
        f"hash_{step}": F.expr(
            f"hash(crc32(substring(units, least(offset | {2 * step}, last), {shingle_bytes})))"
        )
        for step in range(_SHINGLES_PER_ROW)
    }
    rng = random.Random(config.seed)

    def next_minhash() -> Column:
        mask = rng.getrandbits(32) - (1 << 31)
        return F.min(
            F.expr(f"least({', '.join(f'{name} ^ {mask}' for name in hashes)})")
        )

    bands = [
        [F.lit(band), *(next_minhash() for _ in range(config.rows))]
        for band in range(config.bands)
    ]
    return (
        blocks.withColumns(hashes)
        .groupBy("node")
        .agg(
            F.count_if(F.col("offset") == 1).alias("copies"),
            F.array([F.xxhash64(*band) for band in bands]).alias("buckets"),
        )
    )


def with_sketches(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each ``node`` and ``line`` with its distinct shingle count (``size``) and parity bitmap sketch."""
    shingle_sets = texts.select(
        "node", F.array_distinct(hash_shingles("line", config)).alias("shingles")
    )
    blocks = shingle_sets.selectExpr(
        "*", f"explode(sequence(0, size(shingles) - 1, {_FLIPS_PER_ROW})) AS offset"
    )
    # A position's top four bits select the word and its lowest six select the bit, since shifts ignore the rest.
    steps = range(_FLIPS_PER_ROW)
    positions = [
        f"int(coalesce(get(shingles, offset | {step}), 0L) >> 32) AS place_{step}"
        for step in steps
    ]
    valid_flags = [
        f"bigint((offset | {step}) < size(shingles)) AS filled_{step}" for step in steps
    ]
    bit_flips = blocks.selectExpr(
        "node", "size(shingles) AS size", *positions, *valid_flags
    )

    def build_sketch_word(word: int) -> Column:
        bits = (
            f"shiftleft({1 << word}L >> (place_{step} >>> 28) & filled_{step}, place_{step})"
            for step in steps
        )
        return F.bit_xor(F.expr(" ^ ".join(bits)))

    words = [
        build_sketch_word(word).alias(name) for word, name in enumerate(SKETCH_COLUMNS)
    ]
    return texts.join(
        bit_flips.groupBy("node").agg(F.max("size").cast("long").alias("size"), *words),
        "node",
    )


def matching_pairs(pairs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return ``node`` and ``other_node`` for the sketched line ``pairs`` that meet the Jaccard similarity threshold."""

    def is_searchable(line_col: str) -> Column:
        return F.length(line_col).between(
            config.shingle, _MAX_SEARCH_LENGTH
        ) & F.is_valid_utf8(line_col)

    size_by_search = F.col("size") + F.size(_missing_shingles(config))
    size_by_hash = F.size(
        F.array_union(
            hash_shingles("line", config), hash_shingles("other_line", config)
        )
    )
    union_size = F.when(
        is_searchable("line") & is_searchable("other_line"), size_by_search
    ).otherwise(size_by_hash)
    is_similar = bind_once(
        union_size,
        lambda size: config.reached_by(
            F.col("size") + F.col("other_size") - size, size
        ),
    )
    return pairs.filter(F.when(passes_sketch_filter(config), is_similar)).select(
        "node", "other_node"
    )


def _missing_shingles(config: LineMatchConfig) -> Column:
    """Return the distinct shingles of ``other_line`` missing from ``line``, skipping spans that match in full."""

    def find_missing_spans(text: Column, shingles_per_span: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.length(text) - config.shingle + 1, F.lit(shingles_per_span)
        )
        spans = F.transform(
            starts,
            lambda start: F.substring(
                text, start, shingles_per_span + config.shingle - 1
            ),
        )
        return F.filter(spans, lambda span: ~F.contains("line", span))

    unmatched_spans = find_missing_spans(F.col("other_line"), _SHINGLES_PER_SEARCH)
    return F.array_distinct(
        F.flatten(
            F.transform(unmatched_spans, lambda span: find_missing_spans(span, 1))
        )
    )
