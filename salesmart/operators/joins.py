"""Join helpers that bound per-task memory and work when a join key is skewed.

Ordinary joins do not need these, because adaptive query execution (AQE) splits their skewed partitions. This
module covers the cases that AQE does not handle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.parallelism import (
    get_broadcast_threshold,
    estimated_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)

# Hash tables cannot spill. This much Parquet per shuffle partition builds a hash table of tens of megabytes.
_MOST_BYTES_HASHED = 4 * 1024**2
# Number of salt values per join key. Lookup rows are replicated once per salt value.
_SALT_BUCKETS = 8


def with_lookup_hint(
    lookup: DataFrame, sized_like: DataFrame | None = None, tasks: int = 0
) -> DataFrame:
    """Add a shuffle hash join hint to ``lookup``, whose key is unique, so the probe side is streamed without a sort.

    Narrow rows compress so well that a task can get millions of them without a hot key being detected as skew.
    The hint is skipped if Spark plans to broadcast the table, or if it is too large to hash across ``tasks`` tasks
    (at least the session's shuffle partition count). A join result has no known size, so if ``lookup`` is one,
    pass a scan of similar size as ``sized_like``.
    """
    spark = lookup.sparkSession
    can_hash = _can_hash_join(lookup if sized_like is None else sized_like, tasks)
    # Small input files do not get a join result broadcast: Spark uses its uncompressed size after the shuffle.
    return (
        lookup.hint("shuffle_hash")
        if can_hash and estimated_bytes(lookup) > get_broadcast_threshold(spark)
        else lookup
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, sized_like: DataFrame, spread_by: str
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` using :func:`with_lookup_hint`, or a salted join if it is too large to hash.

    The salted join uses more partitions than the session default. AQE does not split the partitions of a shuffle
    with an explicit partition count, so hot keys are salted with a hash of the ``spread_by`` column. Spark chooses
    the join strategy if it plans to broadcast the table or the size is unknown.
    """
    tasks = estimate_task_count(sized_like) * _SALT_BUCKETS
    if (
        not tasks
        or _can_hash_join(sized_like)
        or estimated_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession)
    ):
        return rows.join(with_lookup_hint(lookup, sized_like), key, "left")
    keys = [key, "_lane"]
    salted = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), F.lit(_SALT_BUCKETS)).cast("int")
    )
    replicated = lookup.withColumn(
        "_lane", F.explode(F.lit(list(range(_SALT_BUCKETS))))
    ).repartition(tasks, *keys)
    return (
        salted.repartition(tasks, *keys)
        .join(replicated.hint("shuffle_hash"), keys, "left")
        .drop("_lane")
    )


def _can_hash_join(scan: DataFrame, tasks: int = 0) -> bool:
    return estimated_bytes(scan) <= _MOST_BYTES_HASHED * max(
        tasks, get_shuffle_partitions(scan.sparkSession)
    )


def join_grouped(
    rows: DataFrame, grouped: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated by the same ``keys``, such as their own totals.

    Spark would reuse the aggregation's shuffle for the join, and cannot split a skewed partition that an
    aggregation depends on. Forcing a separate shuffle on the aggregated side avoids this.
    """
    return rows.join(reset_partitioning(grouped, keys), list(keys), how)


def reset_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap ``keys`` in no-op expressions to force a new shuffle in the next operation.

    Otherwise, grouping by a superset of the preceding join's keys would leave a hot key in a single task.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})
