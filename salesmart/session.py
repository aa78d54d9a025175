"""Spark session setup and the configuration that the jobs rely on."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Lookup joins have no broadcast hints; AQE picks the join strategy from runtime statistics. These settings make it
# split partitions skewed by a hot product, customer or order key, even at the cost of an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the 256 MB default would mean tens of millions of rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# Spark sizes partitions by compressed bytes, but order lines expand 10x or more when sorted or grouped.
# Jobs that sort or group all lines use these smaller partitions.
SMALL_PARTITION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.files.openCostInBytes": "1MB",
}

_SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Batches and iterations repeat their query plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active defaults() contexts using each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    app_name: str = "salesmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly configured on the session.

    When contexts overlap, as in concurrent jobs, a setting keeps its first value until the last context exits.
    """
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
