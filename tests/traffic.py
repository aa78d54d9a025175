"""Helpers for measuring shuffle and output volume using Spark task metrics."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def generate_incompressible_text(seed: int, length: int) -> str:
    """Generate a seeded random hex string that resists shuffle compression."""
    return random.Random(seed).randbytes(length // 2).hex()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle and output metrics for Spark jobs run inside the ``with`` block.

    The yielded counter is populated with ``shuffled_bytes``, ``shuffled_rows`` and
    ``written_rows`` only after the block exits.
    """
    scala_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(
            spark.sparkContext._jvm.double, 0
        )
        stages = (
            scala_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    metrics = Counter()
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["written_rows"] += stage.outputRecords()
