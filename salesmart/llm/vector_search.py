"""Exact top-k search by inner product over a sharded, impact-ordered index.

Vectors are hash-partitioned into index shards and queries into blocks, both of bounded size. Each block is searched
against each shard independently, and the per-shard top hits are merged for each query. Neither side is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.corpus import read_table
from salesmart.llm.impact_index import ImpactIndex
from salesmart.operators.ranking import top_per_group
from salesmart.sources.scratch import materialize

_INDEX_SCHEMA = "shard int, ids array<long>, dimensions array<int>, impacts array<long>, ends array<int>, postings array<int>"
_HITS_SCHEMA = pa.schema(dict(query_id=pa.int64(), vec_id=pa.int64(), score=pa.int64()))


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each component of ``embedding`` to ``floor(scale * x)``, returning only ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, or a null or non-finite component. Deduplicates by id, keeping
    the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(is_finite & F.col("vec_id").isNotNull())
    return valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def build_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Materialize an index of :func:`quantise` output, with one row per shard of about ``shard_rows`` vectors."""

    def index_shard(shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by("vec_id")
        index = ImpactIndex.of(
            shard_table["vec_id"].to_numpy(), _to_padded_matrix(shard_table["vector"])
        )
        arrays = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in index._asdict().items()
        }
        return pa.table({"shard": shard_table["shard"][:1], **arrays})

    sharded_vectors = vectors.select(
        "vec_id",
        "vector",
        _hash_bucket(_count_buckets(vectors, shard_rows)).alias("shard"),
    )
    return materialize(
        sharded_vectors.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA),
        "impact_index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of :func:`quantise`. Ties are broken by ascending ``vec_id``, and ``skip_own`` excludes
    the vector with the query's own id. All candidates are returned if there are fewer than ``k``, so an empty index
    yields no rows. Shorter vectors are zero-padded. Scores that overflow 64 bits raise an error.
    """

    def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if len(shard_table) == 0 or len(query_block) == 0:
            return _HITS_SCHEMA.empty_table()
        shard = ImpactIndex(
            *(shard_table[name][0].values.to_numpy() for name in ImpactIndex._fields)
        )
        query_indices, hit_ids, scores = zip(
            *shard.search(_to_padded_matrix(query_block["vector"]), k + skip_own)
        )
        query_ids = query_block["vec_id"].take(
            np.repeat(query_indices, [len(ids) for ids in hit_ids])
        )
        return pa.table(
            [query_ids, np.concatenate(hit_ids), np.concatenate(scores)],
            schema=_HITS_SCHEMA,
        )

    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = _count_buckets(queries, block_rows)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    grouped_index = index.withColumn("block", _explode_buckets(num_blocks)).groupBy(
        "shard", "block"
    )
    replicated_queries = queries.select(
        "vec_id",
        "vector",
        _hash_bucket(num_blocks).alias("block"),
        _explode_buckets(max_shard_id + 1).alias("shard"),
    )
    hits = grouped_index.cogroup(
        replicated_queries.groupBy("shard", "block")
    ).applyInArrow(search_shard, from_arrow_schema(_HITS_SCHEMA))
    candidates = hits.where(F.col("query_id") != F.col("vec_id")) if skip_own else hits
    top_hits = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _count_buckets(vectors: DataFrame, rows_per_bucket: int) -> int:
    return max(1, -(-vectors.count() // rows_per_bucket))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 matches of each embedding whose id is divisible by 20."""
    vectors = materialize(
        quantise(read_table(spark, data_dir, "embeddings")), "vectors"
    )
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), k=20)
