"""Concurrency and partition sizing helpers for when a single job or small file would leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"

# This much Parquet is about half a million order lines, or a few hundred megabytes once they are joined and grouped.
INPUT_BYTES_PER_TASK = 3 * 1024**2


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``action`` to a small number of independent ``items``, running their Spark jobs concurrently.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not resize."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _input_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the session's broadcast threshold."""
    return _input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def estimate_task_count(rows: DataFrame) -> int:
    """Return the task count that limits input to ``INPUT_BYTES_PER_TASK`` each, or 0 if the size is unknown."""
    size = _input_bytes(rows)
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return -(-size // INPUT_BYTES_PER_TASK) if size < default_size else 0


def initial_partitions_conf(rows: DataFrame) -> dict[str, str]:
    """Return the config, if needed, that raises the initial shuffle partition count to :func:`estimate_task_count`.

    AQE coalesces small partitions, but does not split partitions that are uniformly too large.
    """
    tasks = estimate_task_count(rows)
    return (
        {_INITIAL_PARTITIONS: str(tasks)}
        if tasks > get_shuffle_partitions(rows.sparkSession)
        else {}
    )


def min_partitions_conf(rows: DataFrame) -> dict[str, str]:
    """Return the config, if needed, that sets the minimum partition count to half of :func:`estimate_task_count`.

    Otherwise AQE coalesces large shuffles up to the advisory partition size, however much the rows expand downstream.
    """
    tasks = estimate_task_count(rows) // 2
    return (
        {_MIN_PARTITIONS: str(tasks)}
        if tasks > rows.sparkSession.sparkContext.defaultParallelism
        else {}
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
