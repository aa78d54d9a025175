"""PageRank over the co-occurrence graph of basket items, shuffling the baskets only once.

Baskets are hashed into blocks (``block``) and items into the same number of vertex partitions (``home``), and both
are cached with that partitioning. In each iteration, every vertex partition sends each block one value per item in
that block and receives one back. Both sides know the order of these values, so messages carry no item ids, and an
iteration shuffles at most 16 bytes per item per block regardless of the number of baskets.

The UDFs are nested so that they are pickled by value and run on Python workers that cannot import this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.sources.scratch import ScratchTable

# A block of this size needs a few hundred megabytes of task memory.
_ENTRIES_PER_BLOCK = 10_000_000
# Checkpoint interval: shuffle files for this many iterations are on disk at a time.
_STEPS_PER_JOB = 5
_MESSAGE_SCHEMA = "block int, home int, numbers binary"


def basket_page_rank(baskets: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``. Two items share one edge per basket containing both.

    ``baskets`` should be materialized, and ``items`` must hold arrays of at least two distinct integers. The other
    columns act as a salt that spreads identical baskets across blocks. Each basket must fit in a single task.
    """
    spark = baskets.sparkSession
    num_entries = baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    width = max(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        -(-num_entries // _ENTRIES_PER_BLOCK),
    )

    def repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
        return _realias_and_group(rows.repartition(width, key), key)

    bucketed_baskets = baskets.select(
        F.pmod(F.xxhash64(*baskets.columns), F.lit(width)).cast("int").alias("block"),
        "items",
    )
    with (
        ScratchTable(
            _pack_blocks(repartition_and_group(bucketed_baskets, "block"), width),
            "basket_blocks",
        ) as packed_blocks,
        _cache_partitioned_by(packed_blocks.drop("routes"), "block", width) as blocks,
        _cache_partitioned_by(
            _pack_vertex_partitions(
                repartition_and_group(
                    packed_blocks.select("block", F.inline("routes")), "home"
                )
            ),
            "home",
            width,
        ) as vertex_partitions,
    ):
        initial_score = 1 / (vertex_partitions.agg(F.sum("size")).first()[0] or 1)
        contributions = vertex_partitions.select(
            F.lit(0).alias("block"), "home", F.lit(None).cast("binary").alias("numbers")
        )
        checkpoint = None
        for iteration in range(iterations):
            if iteration and iteration % _STEPS_PER_JOB == 0:
                checkpoint = ScratchTable(
                    contributions, "replies", supersedes=checkpoint
                )
                contributions = checkpoint.rows
            edge_scores = _update_scores(
                vertex_partitions,
                repartition_and_group(contributions, "home"),
                initial_score,
                damping,
                last=False,
            )
            contributions = _compute_block_contributions(
                blocks, repartition_and_group(edge_scores, "block")
            )
        scores = _update_scores(
            vertex_partitions,
            repartition_and_group(contributions, "home"),
            initial_score,
            damping,
            last=True,
        )
        return ScratchTable(scores, "scores", supersedes=checkpoint).rows


def _realias_and_group(rows: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, re-aliasing the columns because a multi-iteration plan reads the same table repeatedly."""
    return rows.toDF(*rows.columns).groupBy(F.col(key))


@contextmanager
def _cache_partitioned_by(rows: DataFrame, key: str, width: int) -> Iterator[DataFrame]:
    """Cache ``rows`` in ``width`` sorted partitions so that grouping by ``key`` needs no shuffle or sort."""
    cached_df = (
        rows.repartition(width, key)
        .sortWithinPartitions(key)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _pack_blocks(baskets: GroupedData, width: int) -> DataFrame:
    """Pack each block into one row, assigning local item indices by vertex partition and then by id.

    ``sizes`` holds the basket sizes and ``members`` the local indices of their items. ``routes`` is the routing
    table: the item ids for each vertex partition, with their degrees within this block.
    """

    def pack_block(group: pa.Table) -> pa.Table:
        item_lists = group["items"].combine_chunks()
        sizes = item_lists.value_lengths().to_numpy().astype(np.int32)
        ids, members = np.unique(
            item_lists.flatten().to_numpy().astype(np.int64, copy=False),
            return_inverse=True,
        )
        degrees = np.bincount(members, np.repeat(sizes - 1, sizes))
        item_partitions = (
            ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ) % np.uint64(width)
        sort_order = np.argsort(item_partitions, kind="stable")
        partition_ids, start_offsets = np.unique(
            item_partitions[sort_order], return_index=True
        )
        routes = [
            {
                "home": int(partition_id),
                "ids": ids[indices].tobytes(),
                "links": degrees[indices].tobytes(),
            }
            for partition_id, indices in zip(
                partition_ids, np.split(sort_order, start_offsets[1:])
            )
        ]
        route_type = pa.struct(
            {"home": pa.int32(), "ids": pa.binary(), "links": pa.binary()}
        )
        local_indices = np.argsort(sort_order).astype(np.int32)[members]
        columns = [
            group["block"][:1],
            [sizes.tobytes()],
            [local_indices.tobytes()],
            pa.array([routes], pa.list_(route_type)),
        ]
        return pa.table(columns, ["block", "sizes", "members", "routes"])

    routes_ddl = "array<struct<home int, ids binary, links binary>>"
    return baskets.applyInArrow(
        pack_block, f"block int, sizes binary, members binary, routes {routes_ddl}"
    )


def _pack_vertex_partitions(routes: GroupedData) -> DataFrame:
    """Pack each vertex partition into one row: item ``ids``, degrees (``links``) and per-block indices (``slots``)."""

    def pack_partition(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        ids_by_block = [
            np.frombuffer(ids, np.int64) for ids in group["ids"].to_pylist()
        ]
        ids, slots = np.unique(np.concatenate(ids_by_block), return_inverse=True)
        arrays = {
            "ids": ids,
            "links": np.bincount(
                slots, np.frombuffer(b"".join(group["links"].to_pylist()))
            ),
            "slots": slots.astype(np.int32),
            "blocks": group["block"].to_numpy(),
            "ends": np.cumsum(
                [len(item_ids) for item_ids in ids_by_block], dtype=np.int64
            ),
        }
        packed_columns = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {"home": group["home"][:1], "size": [len(ids)], **packed_columns}
        )

    schema = "home int, size bigint, ids binary, links binary, slots binary, blocks binary, ends binary"
    return routes.applyInArrow(pack_partition, schema)


def _update_scores(
    vertex_partitions: DataFrame,
    contributions: GroupedData,
    initial_score: float,
    damping: float,
    last: bool,
) -> DataFrame:
    """Aggregate contributions into scores. Return them if ``last``; otherwise send score / degree to the blocks.

    A null contribution initializes every item to the uniform ``initial_score``.
    """

    def score_partition(partition: pa.Table, messages: pa.Table) -> pa.Table:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(partition[name][0].as_buffer(), dtype)

        slots = unpack_column("slots", np.int32)
        degrees = unpack_column("links", np.float64)
        scores = np.full(len(degrees), initial_score)
        if not messages["numbers"].null_count:
            item_contributions = np.frombuffer(
                b"".join(messages.sort_by("block")["numbers"].to_pylist())
            )
            scores = (1 - damping) * initial_score + damping * np.bincount(
                slots, item_contributions
            )
        if last:
            return pa.table({"item": unpack_column("ids", np.int64), "score": scores})
        payloads = [
            chunk.tobytes()
            for chunk in np.split(
                (scores / degrees)[slots], unpack_column("ends", np.int64)[:-1]
            )
        ]
        sender_ids = pa.repeat(partition["home"][0], len(payloads))
        return pa.table(
            {
                "block": unpack_column("blocks", np.int32),
                "home": sender_ids,
                "numbers": payloads,
            }
        )

    schema = "item bigint, score double" if last else _MESSAGE_SCHEMA
    return (
        _realias_and_group(vertex_partitions, "home")
        .cogroup(contributions)
        .applyInArrow(score_partition, schema)
    )


def _compute_block_contributions(
    blocks: DataFrame, edge_scores: GroupedData
) -> DataFrame:
    """Sum each item's contributions from co-occurring items per block, and send them to its vertex partition."""

    def propagate_scores(block: pa.Table, messages: pa.Table) -> pa.Table:
        sizes, members = (
            np.frombuffer(block[name][0].as_buffer(), np.int32)
            for name in ("sizes", "members")
        )
        messages = messages.sort_by("home")
        score_arrays = [
            np.frombuffer(payload) for payload in messages["numbers"].to_pylist()
        ]
        member_scores = np.concatenate(score_arrays)[members]
        basket_totals = np.add.reduceat(member_scores, np.cumsum(sizes) - sizes)
        contributions = np.bincount(
            members, np.repeat(basket_totals, sizes) - member_scores
        )
        payloads = [
            chunk.tobytes()
            for chunk in np.split(
                contributions, np.cumsum([len(scores) for scores in score_arrays])[:-1]
            )
        ]
        return pa.table(
            {"block": messages["block"], "home": messages["home"], "numbers": payloads}
        )

    return (
        _realias_and_group(blocks, "block")
        .cogroup(edge_scores)
        .applyInArrow(propagate_scores, _MESSAGE_SCHEMA)
    )
