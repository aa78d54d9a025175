"""Hash-based approximations: distinct-count sketches and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch of 2^14 buckets takes about 16 kB at most, and its estimate has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def distinct_sketch(values: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch does not support dates or decimals and would skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _SKETCH_BITS
    )


def in_sample(key: Column, downsample_factor: int) -> Column:
    """Return true for about one in ``downsample_factor`` keys. The result is deterministic for a given key."""
    return F.xxhash64(key) <= 2**64 // downsample_factor - 2**63 - 1
