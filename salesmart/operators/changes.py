"""Change data capture (CDC) for full-row inserts, updates and deletes that may be late, out of order or duplicated.

Conflicts are resolved by last-write-wins: for each key, the latest change by ``changed_at``, then ``change_id``,
is applied. A delete removes the row, and any other operation upserts the entire row, including nulls.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import first_per_group
from salesmart.schemas import ID, TIMESTAMP

INSERT, UPDATE, DELETE = "I", "U", "D"

# Columns that order the changes for a key. A versioned row has these plus the ``deleted`` tombstone flag.
PRECEDENCE_COLUMNS = ("changed_at", "change_id")
VERSION_COLUMNS = (*PRECEDENCE_COLUMNS, "deleted")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key as a versioned row."""
    latest_changes = first_per_group(
        changes, [key], [F.desc(name) for name in PRECEDENCE_COLUMNS]
    )
    return latest_changes.withColumn("deleted", F.col("change_op") == DELETE).drop(
        "change_op", "received_at"
    )


def with_baseline_version(df: DataFrame) -> DataFrame:
    """Add version columns that mark each row as unchanged, so that any change supersedes it."""
    null_version = {
        "changed_at": F.lit(None).cast(TIMESTAMP),
        "change_id": F.lit(None).cast(ID),
    }
    return df.withColumns({**null_version, "deleted": F.lit(False)})


def drop_deleted_rows(versioned_df: DataFrame) -> DataFrame:
    """Filter out deleted rows and drop the version columns."""
    return versioned_df.filter(~F.col("deleted")).drop(*VERSION_COLUMNS)


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes in ``changes`` to ``df``."""
    unchanged_df = df.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged_df.unionByName(drop_deleted_rows(get_latest_changes(changes, key)))


def filter_newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the incoming versioned rows that have a new key or are newer than the stored row for their key.

    Only previously changed stored rows can take precedence. Parquet statistics let the scan skip the rest.
    """
    changed_df = stored_df.filter(F.col("change_id").isNotNull())
    joined_df = incoming_df.join(
        changed_df.select(*key_columns, F.struct(*PRECEDENCE_COLUMNS).alias("_stored")),
        key_columns,
        "left",
    )
    is_newer = F.col("_stored").isNull() | (
        F.struct(*PRECEDENCE_COLUMNS) > F.col("_stored")
    )
    return joined_df.filter(is_newer).drop("_stored")


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a materialized change feed into ``num_batches`` equal ``received_at`` intervals, oldest first."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = changes.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        changes.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(boundaries)
    ]
