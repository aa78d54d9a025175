"""Exact substring deduplication: find and remove every long passage that occurs more than once in a corpus.

A corpus is too large for a single suffix array, but suffixes with a common prefix of ``min_length`` bytes fall in
fragments with the same key (see :mod:`salesmart.llm.fragments`), so the array can be built and scanned per key:

1. Split texts into fragments, shuffling only their keys, digests and positions. Drop keys that occur once.
2. Fetch the bytes of each remaining fragment once, regardless of how many copies it has.
3. Build an enhanced suffix array over each key's fragments and read maximal repeats from its LCP interval tree.
4. For a skewed key with too many distinct fragments (e.g. a passage found in a third of all documents), repeat from
   step 1 with those fragments as the texts and finer-grained keys. The finest key is the hash of a single window.
5. Map the repeats back to every occurrence of their fragments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.batches import split_batches
from salesmart.llm.corpus import bind_once, read_table, unique_column_name, utf8_bytes
from salesmart.llm.fragments import Fragmenter
from salesmart.llm.suffix_array import EnhancedSuffixArray
from salesmart.operators.joins import reset_partitioning, join_grouped
from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.session import defaults
from salesmart.sources.scratch import ScratchTable, materialize

_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
_FLAG = pa.bool_()
# Texts and fragments are identified by a 128-bit content ``digest``; ``parent`` is the digest of the enclosing text.
_OCCURRENCES_SCHEMA = pa.schema(
    dict(
        key=_LONG,
        digest=_BYTES,
        parent=_BYTES,
        start=_INT,
        length=_INT,
        copies=_LONG,
        recurs=_FLAG,
    )
)
_REPEATS_SCHEMA = pa.schema(
    dict(repeat_id=_BYTES, digest=_BYTES, start=_INT, length=_INT)
)

_BYTES_PER_SUFFIX_ARRAY = 16 * 1024
# Keep Arrow batches small: each running task holds one off-heap in both the executor and its Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least ``min_length`` bytes.

    Keys with more than ``max_fragments`` distinct fragments are split further, without changing the bytes removed.
    """

    min_length: int = 400
    max_fragments: int = 32

    @property
    def choices(self) -> list[int]:
        """The number of candidate substrings for a window's key in each pass."""
        return sorted(
            {max(1, self.min_length // 2), max(1, self.min_length // 25), 1},
            reverse=True,
        )


class _PassResult(NamedTuple):
    places: DataFrame
    repeats: DataFrame


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return repeat occurrences: ``repeat_id``, ``doc_id``, and zero-based ``start`` and ``length`` in UTF-8 bytes.

    Repeats are maximal only within their fragments, so a longer repeat is returned as a chain of overlapping
    groups. The output has one row per occurrence because group size is unbounded. Nulls and duplicate rows are
    handled as in :func:`remove_repeats`.
    """
    repeats = _map_to_text_ranges(
        _run_search_passes(docs, config), lambda ranges: ranges
    )
    doc_repeats = docs.select("doc_id", _text_digest().alias("digest")).join(
        repeats, "digest"
    )
    return doc_repeats.select(
        F.lower(F.hex("repeat_id")).alias("repeat_id"), "doc_id", "start", "length"
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add the ``removed`` UTF-8 byte ranges (``start``, ``length``) and the remaining ``kept`` bytes to ``docs``.

    A byte is removed if it lies in a ``min_length``-byte substring that also occurs at another position, in any
    document, even if the two overlap. All copies are removed, and a range boundary may split a multi-byte
    character. Matches never span documents.

    Null text is treated as empty, and long texts are never truncated. Ids are ignored and may be null, and
    duplicate rows count as copies. Empty input returns no rows.
    """
    digest_col = unique_column_name(docs, "digest")
    grouped_ranges = _map_to_text_ranges(
        _run_search_passes(docs, config), _merged
    ).groupBy(F.col("digest").alias(digest_col))
    removals = grouped_ranges.agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("removed")
    )
    annotated = (
        docs.drop("removed")
        .withColumn(digest_col, _text_digest())
        .join(materialize(removals, "runs"), digest_col, "left")
    )
    annotated = annotated.withColumn("removed", F.coalesce("removed", F.array())).drop(
        digest_col
    )
    return annotated.withColumn(
        "kept",
        bind_once(
            utf8_bytes(), lambda data: _remove_byte_ranges(F.col("removed"), data)
        ),
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(utf8_bytes(), 256), 1, 32))


def _run_search_passes(
    docs: DataFrame, config: RepeatSearchConfig
) -> list[_PassResult]:
    """Search the documents, re-splitting skewed keys until none remain, and return each pass's materialized result."""
    texts = docs.select(
        _text_digest().alias("digest"),
        F.lit(1).alias("copies"),
        utf8_bytes().alias("data"),
    )
    passes, fragment_tables = [], []
    with defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        for choices in config.choices:
            occurrences = _find_shared_occurrences(texts, config.min_length, choices)
            fragment_tables.append(
                ScratchTable(_distinct_fragments(occurrences, texts), "fragments")
            )
            is_skewed = (F.col("rivals") > config.max_fragments) & F.lit(choices > 1)
            repeats = _find_maximal_repeats(
                fragment_tables[-1].rows.where(~is_skewed), config.min_length
            )
            passes.append(_PassResult(occurrences, materialize(repeats, "repeats")))
            texts = (
                fragment_tables[-1]
                .rows.where(is_skewed)
                .select("digest", "copies", "data")
            )
            if texts.isEmpty():
                break
    for table in fragment_tables:
        table.drop()
    return passes


def _find_shared_occurrences(
    texts: DataFrame, min_length: int, choices: int
) -> DataFrame:
    """Return the positions of fragments whose key occurs more than once, summing copies across identical texts."""
    fragments = texts.mapInArrow(
        partial(_fragment_batches, min_length=min_length, choices=choices),
        from_arrow_schema(_OCCURRENCES_SCHEMA),
    )
    with ScratchTable(fragments, "all_places") as occurrences:
        key_counts = occurrences.groupBy("key").agg(
            F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("seen")
        )
        shared = join_grouped(
            occurrences, key_counts.where(F.col("seen") > 1), ["key"], "left_semi"
        )
        grouped = reset_partitioning(shared, ["key"]).groupBy(
            *(name for name in _OCCURRENCES_SCHEMA.names if name != "copies")
        )
        return materialize(grouped.agg(F.sum("copies").alias("copies")), "places")


def _fragment_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    fragmenter = Fragmenter(min_length, choices)
    # Fewer choices produce more rows per input byte, so scale the chunk size down accordingly.
    for texts in split_batches(batches, 16 * 1024 * choices):
        rows = [
            (
                key,
                xxhash.xxh3_128_digest(data[start:end]),
                parent,
                start,
                end - start,
                copies,
                recurs,
            )
            for parent, copies, data in zip(*texts.to_pydict().values())
            for key, start, end, recurs in fragmenter.cut(data)
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), _OCCURRENCES_SCHEMA)


def _distinct_fragments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct fragment with its ``data``, ``copies`` and its key's distinct fragment count (``rivals``)."""
    distinct = occurrences.groupBy("key", "digest", "length", "recurs").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("parent", "start")).alias("place"),
    )
    fragment_counts = distinct.groupBy("key").agg(F.count("*").alias("rivals"))
    fragment = F.struct(
        "key", "digest", "recurs", "copies", "rivals", "place.start", "length"
    )
    by_parent = (
        join_grouped(distinct, fragment_counts, ["key"])
        .groupBy("place.parent")
        .agg(F.collect_list(fragment).alias("list"))
    )
    parent_texts = texts.select(F.col("digest").alias("parent"), "data").dropDuplicates(
        ["parent"]
    )

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "list",
            lambda frag: frag.withField(
                "data", F.substring(data, frag.start + 1, frag.length)
            ),
        )

    return (
        parent_texts.join(by_parent, "parent")
        .select(F.inline(bind_once(F.col("data"), attach_bytes)))
        .drop("start", "length")
    )


def _find_maximal_repeats(fragments: DataFrame, min_length: int) -> DataFrame:
    by_key = fragments.repartition(
        get_shuffle_partitions(fragments.sparkSession), "key"
    ).groupBy("key")
    buckets = by_key.agg(
        F.collect_list(F.struct("digest", "copies", "recurs", "data")).alias("bucket")
    )
    return buckets.select("bucket").mapInArrow(
        partial(_scan, min_length=min_length), from_arrow_schema(_REPEATS_SCHEMA)
    )


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield maximal repeats. Keys can share a suffix array because no ``min_length``-byte prefix matches across keys."""
    for batch in split_batches(batches, 16 * _BYTES_PER_SUFFIX_ARRAY):
        rows = set()
        for buckets in split_batches([batch], _BYTES_PER_SUFFIX_ARRAY):
            entries = [
                entry
                for bucket in buckets["bucket"].to_pylist()
                for entry in _entries(bucket, min_length)
            ]
            digests, texts, suffix_counts = zip(*entries)
            suffix_array = EnhancedSuffixArray(texts, suffix_counts)
            for length, ranks in suffix_array.maximal_repeats(min_length):
                text_ids, starts = (
                    suffix_array.text[ranks].tolist(),
                    suffix_array.offset[ranks].tolist(),
                )
                repeat_id = xxhash.xxh3_128_digest(
                    texts[text_ids[0]][starts[0] : starts[0] + length]
                )
                rows.update(
                    (repeat_id, digests[text_id], start, length)
                    for text_id, start in zip(text_ids, starts)
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), _REPEATS_SCHEMA)


def _entries(bucket: list[dict], min_length: int) -> Iterator[tuple[bytes, bytes, int]]:
    """Yield the suffix array inputs (digest, bytes, suffix count) for the fragments of one key.

    A copy's inner suffixes are preceded by the same bytes as the original's, so they cannot start a maximal repeat
    between the two. Only the first suffix is needed for a copy, or for a fragment that can match only its copies.
    """
    for fragment in bucket:
        digest = fragment["digest"]
        data = fragment["data"]
        yield digest, data, (
            len(data) - min_length + 1 if len(bucket) > 1 or fragment["recurs"] else 1
        )
        if fragment["copies"] > 1:
            yield digest, data, 1


def _map_to_text_ranges(
    passes: list[_PassResult], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map the repeats from all passes to byte ranges in the original texts, applying ``combine`` at each level."""
    ranges = None
    for occurrences, repeats in reversed(passes):
        fragment_ranges = combine(
            repeats if ranges is None else repeats.select(ranges.columns).union(ranges)
        )
        offsets = occurrences.select("digest", "parent", F.col("start").alias("shift"))
        parent_columns = {
            "digest": F.col("parent"),
            "start": F.col("start") + F.col("shift"),
        }
        ranges = (
            join_grouped(offsets, fragment_ranges, ["digest"])
            .withColumns(parent_columns)
            .select(fragment_ranges.columns)
        )
    return combine(ranges)


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent byte ``ranges`` within each text."""
    start = F.col("start")
    end = F.col("start") + F.col("length")
    window = Window.partitionBy("digest").orderBy("start")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    gaps = ranges.select(
        "digest", "start", "length", (start > prev_max_end).alias("after_gap")
    )
    runs = gaps.withColumn("run", F.count_if("after_gap").over(window)).groupBy(
        "digest", "run"
    )
    return runs.agg(
        F.min(start).alias("start"), (F.max(end) - F.min(start)).alias("length")
    ).drop("run")


def _remove_byte_ranges(ranges: Column, data: Column) -> Column:
    """Remove ``ranges`` from ``data``. ``array_join`` only accepts strings; the casts leave the bytes unchanged."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(ranges, lambda span: span.start + span.length)
    )
    ends = F.concat(ranges.start, F.array(F.length(data)))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return per-document removal stats and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        F.aggregate(
            "removed.length",
            F.lit(0).cast("long"),
            lambda total, length: total + length,
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
