"""Cluster similar lines using MinHash banding, exact Jaccard verification and distributed union-find.

Lines that share an LSH bucket and meet the similarity threshold are assigned to the same connected component,
without enumerating every pair in the bucket:

1. Each line is verified against the most frequent line in each of its buckets, which connects a cluster of near
   duplicates with a linear number of edges.
2. The remaining pairs involve an *unmatched* line (counted in ``outsiders``): one that is not in its bucket's
   largest component. A sketch filter in the join condition prunes nearly all of them. Hot buckets, those with
   many unmatched lines, are first split by their lines' rarest shingles.

Neither filter in step 2 has false negatives: they never prune a pair that verification would accept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.corpus import bind_once
from salesmart.operators.components import connected_components
from salesmart.operators.joins import join_grouped
from salesmart.operators.sieve import bloom_filter_join
from salesmart.sources.scratch import ScratchTable

SKETCH_COLUMNS = [f"bits_{word}" for word in range(16)]


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if the Jaccard similarity of their ``shingle``-character substring sets is at least ``threshold``.

    A line shorter than ``shingle`` is treated as one shingle. A pair with similarity ``s`` is compared with
    probability ``1 - (1 - s ** rows) ** bands``: by default 99.3% at 0.8 and 99.99% at 0.9. Increasing ``rows`` and
    ``bands`` costs more hashing but yields fewer false positives, which is worthwhile for billions of lines. A
    bucket is hot if it has more than ``crowd`` unmatched lines.
    """

    shingle: int = 10
    threshold: float = 0.8
    bands: int = 7
    rows: int = 3
    crowd: int = 1000
    seed: int = 0

    def reached_by(self, intersection: Column, union: Column) -> Column:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio()
        return intersection.cast("long") * denominator >= union.cast("long") * numerator

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Check whether two shingle sets match, given their symmetric difference size and the sum of their sizes."""
        numerator, denominator = self._ratio()
        return diff_size.cast("long") * (denominator + numerator) <= total_size.cast(
            "long"
        ) * (denominator - numerator)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class ShingleBackend(Protocol):
    """Interface for the steps that scan every character, implemented by ``shingles_sql`` and ``shingles_numpy``."""

    band_buckets: Callable[[DataFrame, LineMatchConfig], DataFrame]
    with_sketches: Callable[[DataFrame, LineMatchConfig], DataFrame]
    matching_pairs: Callable[[DataFrame, LineMatchConfig], DataFrame]


def shared_buckets(banded: DataFrame) -> ScratchTable:
    """Explode ``buckets`` and return ``bucket``, ``node`` and ``copies`` for those with more than one node."""
    members = banded.select(F.explode("buckets").alias("bucket"), "node", "copies")
    multi_node_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    with ScratchTable(multi_node_buckets.select("bucket"), "shared_buckets") as shared:
        return ScratchTable(
            bloom_filter_join(members, shared, "bucket"), "line_buckets"
        )


def similar_components(
    members: DataFrame,
    texts: DataFrame,
    config: LineMatchConfig,
    backend: ShingleBackend,
) -> DataFrame:
    """Return ``node`` and ``root`` for :func:`shared_buckets` nodes that match a smaller node, directly or transitively.

    ``texts`` provides the ``line`` for each ``node``. Both inputs are read several times and should be materialized.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_profiles = (
            pairs.distinct()
            .join(profiles, "node")
            .join(_with_other_prefix(profiles), "other_node")
        )
        return backend.matching_pairs(pair_profiles, config)

    with ScratchTable(
        backend.with_sketches(texts, config), "line_profiles"
    ) as profiles:
        initial_roots = connected_components(verify_pairs(_leader_pairs(members))).toDF(
            "node", "root"
        )
        labeled = members.join(initial_roots, "node", "left").select(
            "bucket", "node", F.coalesce("root", "node").alias("root")
        )
        with (
            ScratchTable(
                _flag_unmatched_members(labeled), "mixed_buckets"
            ) as mixed_buckets,
            _unmatched_candidate_pairs(mixed_buckets, profiles, config) as pairs,
        ):
            return connected_components(initial_roots.union(verify_pairs(pairs))).toDF(
                "node", "root"
            )


def _unmatched_candidate_pairs(
    members: DataFrame, profiles: DataFrame, config: LineMatchConfig
) -> ScratchTable:
    """Find candidate pairs that include an unmatched line, in buckets with multiple components.

    Each search runs as a separate job. Spark replans the whole job and regenerates its plan description after every
    shuffle, so planning memory grows quadratically with the number of shuffles.
    """
    is_hot = F.col("outsiders") > config.crowd
    is_unmatched = F.col("outside")
    regular = members.filter(~is_hot)
    pairs = ScratchTable(
        _find_candidate_pairs(regular, regular.filter(is_unmatched), profiles, config),
        "line_pairs",
    )
    if members.filter(is_hot).isEmpty():
        return pairs
    with ScratchTable(
        _rebucket_by_rare_shingles(members.filter(is_hot), profiles, config),
        "divided_buckets",
    ) as rebucketed:
        indexed = rebucketed.filter("very_early")
        for left, right in [
            (rebucketed, indexed.filter(is_unmatched)),
            (rebucketed.filter(is_unmatched), indexed.filter(~is_unmatched)),
        ]:
            new_pairs = _find_candidate_pairs(left, right, profiles, config)
            pairs = ScratchTable(
                pairs.rows.union(new_pairs).distinct(), "line_pairs", supersedes=pairs
            )
    return pairs


def hash_shingles(line: str, config: LineMatchConfig) -> Column:
    """Return the 64-bit hashes of a line's shingles, including duplicates."""
    width = 4 * config.shingle

    def hash_windows(code_points: Column) -> Column:
        offsets = F.sequence(
            F.lit(1), F.greatest(F.length(code_points) - width + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            offsets, lambda offset: F.xxhash64(F.substring(code_points, offset, width))
        )

    return bind_once(F.encode(line, "UTF-32"), hash_windows)


def explode_distinct_shingles(config: LineMatchConfig) -> Column:
    """Explode ``line`` into one row per distinct ``shingle`` hash."""
    return F.explode(F.array_distinct(hash_shingles("line", config))).alias("shingle")


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _equals_other(name: str) -> Column:
    return F.col(name) == F.col(f"other_{name}")


def passes_sketch_filter(config: LineMatchConfig) -> Column:
    """Check whether two lines could match based on their sketches.

    Each shingle flips one bit of its line's sketch. Shared shingles cancel out, so the Hamming distance between
    two sketches is a lower bound on the number of shingles in which the lines differ.
    """
    hamming_distance = F.expr(
        " + ".join(f"bit_count({name} ^ other_{name})" for name in SKETCH_COLUMNS)
    )
    size = F.col("size")
    other_size = F.col("other_size")
    return config.allows(
        F.greatest(hamming_distance, F.abs(size - other_size)), size + other_size
    )


def _leader_pairs(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("copies"), "node")).node.alias("other_node")
    )
    with_leader = join_grouped(members, leaders, ["bucket"])
    return with_leader.filter(~_equals_other("node")).select("node", "other_node")


def _flag_unmatched_members(members: DataFrame) -> DataFrame:
    """Return members of buckets with unmatched lines, which are counted in ``outsiders`` and flagged as ``outside``."""
    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    mixed_buckets = join_grouped(
        members, bucket_stats.filter(F.col("outsiders") > 0), ["bucket"]
    )
    return mixed_buckets.withColumn("outside", F.col("root") != F.col("largest")).drop(
        "largest"
    )


def _find_candidate_pairs(
    members: DataFrame,
    other_members: DataFrame,
    profiles: DataFrame,
    config: LineMatchConfig,
) -> DataFrame:
    """Find node pairs, smaller node first, that share a bucket but not a component and pass the sketch filter.

    A pair is needed only in its first shared bucket, so it is skipped if its ``earlier`` buckets overlap. In shingle
    buckets, the suffix length (``rest``) of both lines must also be large enough for a match.
    """
    suffix_size = F.col("rest" if "rest" in members.columns else "size")
    preceding_window = (
        Window.partitionBy("node")
        .orderBy(suffix_size.desc(), "bucket")
        .rowsBetween(-config.bands, -1)
    )
    filter_cols = {
        "rest": suffix_size,
        "earlier": F.collect_list("bucket").over(preceding_window),
    }
    left, right = (
        side.join(profiles.drop("line"), "node").withColumns(filter_cols)
        for side in (members, other_members)
    )
    size = F.col("size")
    other_size = F.col("other_size")
    max_overlap = F.least("rest", "other_rest")
    is_longer = (size > other_size) | (
        _equals_other("size") & (F.col("node") > F.col("other_node"))
    )
    conditions = [
        _equals_other("bucket") & ~_equals_other("root"),
        is_longer | ~F.col("outside"),
        config.reached_by(max_overlap, size + other_size - max_overlap),
        passes_sketch_filter(config),
        ~F.arrays_overlap("earlier", "other_earlier"),
    ]
    pairs = left.join(_with_other_prefix(right), conditions)
    return pairs.select(
        F.least("node", "other_node").alias("node"),
        F.greatest("node", "other_node").alias("other_node"),
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, profiles: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Assign the lines in ``members`` to new buckets, one for each of their rarest shingles.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
    shingles ordered rarest first, the first one that two matching lines share must be in the probing prefix of both
    and the indexing prefix (``very_early``) of the shorter, since the suffix starting there must contain their whole
    intersection. Lines that only share a template start with unique shingles, so they are never paired.
    """
    lines = members.select("node", "root").distinct().join(profiles, "node")
    shingles = lines.select("node", "root", "size", explode_distinct_shingles(config))
    with_counts = join_grouped(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    size, suffix_size = F.col("size"), F.col("rest")
    position = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "shingle")
    )
    prefixes = with_counts.withColumn("rest", size - position + 1).filter(
        config.reached_by(suffix_size, size)
    )
    in_index_prefix = config.reached_by(suffix_size, 2 * size - suffix_size).alias(
        "very_early"
    )
    shared = prefixes.filter(F.col("count") > 1).withColumnRenamed("shingle", "bucket")
    return _flag_unmatched_members(
        shared.select("bucket", "node", "root", "rest", in_index_prefix)
    )
