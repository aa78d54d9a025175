"""Audit the CDC feeds by day for duplicate, late and inconsistent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.changes import DELETE, INSERT, PRECEDENCE_COLUMNS, UPDATE
from salesmart.operators.columns import union_by_name
from salesmart.operators.ordered import BLOCK, BlockWindow
from salesmart.sources.tables import ParquetSource

# Maps each feed to its change table, target table and key column.
FEEDS = {
    "orders": ("order_changes", "order_headers", "order_id"),
    "products": ("product_changes", "products", "product_id"),
}


def audit_feed(events: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return counts of deliveries, distinct changes and anomalies, plus the maximum lag, per UTC arrival date.

    A change is out of order (``overtaken``) if a later change to its key arrived first. An insert of an existing key,
    or an update or delete of a missing key, indicates a lost change. Handles arbitrarily skewed keys.
    """
    changes = events.groupBy(
        key, "change_op", "received_at", *PRECEDENCE_COLUMNS
    ).count()
    asc_window = BlockWindow(by=[key], order=PRECEDENCE_COLUMNS)
    with_previous_op = asc_window.previous(
        asc_window.split(changes), "change_op", "previous_op"
    ).drop(BLOCK)

    # Break event-time ties by latest arrival first, so simultaneous changes do not flag each other as out of order.
    received_micros = F.unix_micros("received_at")
    changed_micros = F.unix_micros("changed_at")
    desc_window = BlockWindow(by=[key], order=["latest_first", "slowest_first"])
    desc_blocks = desc_window.split(
        with_previous_op.withColumns(
            {"latest_first": -changed_micros, "slowest_first": -received_micros}
        )
    )
    with_first_arrival = desc_window.running_minimum(
        desc_blocks, "received_at", "first_arrival"
    )

    joined_df = with_first_arrival.join(
        target_df.select(key, F.lit(True).alias("in_table")), key, "left"
    )
    key_exists = F.coalesce(F.col("previous_op") != DELETE, "in_table", F.lit(False))
    operation = F.col("change_op")
    received_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / 86400).cast("int")
    )
    return joined_df.groupBy(received_day.alias("received_day")).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("changes"),
        F.count_if(F.col("first_arrival") < F.col("received_at")).alias("overtaken"),
        F.count_if((operation == INSERT) & key_exists).alias("inserts_of_existing"),
        F.count_if((operation == UPDATE) & ~key_exists).alias("updates_of_missing"),
        F.count_if((operation == DELETE) & ~key_exists).alias("deletes_of_missing"),
        (F.max(received_micros - changed_micros) / 1e6).alias("max_lag_seconds"),
    )


def run_change_feed_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit both CDC feeds for duplicate, late, out-of-order and missing events."""
    source = ParquetSource(spark, source_dir)
    return union_by_name(
        audit_feed(source[change_table], source[target_table], key).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, (change_table, target_table, key) in FEEDS.items()
    )
