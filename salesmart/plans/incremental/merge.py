"""Maintain replicas of the orders and the product dimension from their change feeds.

A replica tracks the last change applied to each row and retains deleted rows as tombstones. Stale or
duplicate changes are therefore ignored, so merges are idempotent and the result does not depend on batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.changes import (
    split_by_arrival_time,
    filter_newer_than_stored,
    drop_deleted_rows,
    with_baseline_version,
    get_latest_changes,
)
from salesmart.schemas import ORDER_DATABASE, PRODUCT_DIM
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import new_scratch_path
from salesmart.sources.tables import ParquetSource, Source, replacing

# Default number of batches to split a stored change feed into.
NUM_BATCHES = 3


def merge_versioned(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert the ``incoming`` rows whose version is newer than the one stored in ``table`` for the same key."""
    table.upsert(filter_newer_than_stored(incoming, table.read(), table.key))


class OrderCopy:
    """A replica of the orders stored at ``path``, initialized from the source on first use."""

    def __init__(self, spark: SparkSession, source: Source, path: str):
        self.table = KeyedTable(spark, path, ["order_id"])
        if not self.table.exists():
            self.table.upsert(with_baseline_version(source["order_headers"]))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of ``order_changes``, writing only the affected orders."""
        merge_versioned(self.table, get_latest_changes(changes, "order_id"))

    def read(self) -> DataFrame:
        """Return the non-deleted orders; ``last_change_id`` is null for orders that have never changed."""
        stored = self.table.read().withColumn("last_change_id", F.col("change_id"))
        return drop_deleted_rows(stored).select(
            *ORDER_DATABASE["order_headers"].names, "last_change_id"
        )


def build_product_dim_rows(source: Source, versioned_products: DataFrame) -> DataFrame:
    """Join versioned products to their categories, marking products with no matching category as deleted."""
    products = model.products(replacing(source, products=versioned_products))
    categories = model.categories(source).withColumn("categorized", F.lit(True))
    joined = products.join(categories, "categoryid", "left")
    return joined.withColumn(
        "deleted", F.col("deleted") | F.col("categorized").isNull()
    ).drop("categorized")


class ProductDimCopy:
    """A replica of the product dimension stored at ``path``, built from the source on first use."""

    def __init__(self, spark: SparkSession, source: Source, path: str):
        self.source = source
        self.table = KeyedTable(spark, path, ["productid"])
        if not self.table.exists():
            self.table.upsert(
                build_product_dim_rows(
                    source, with_baseline_version(source["products"])
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of ``product_changes``; products are added or removed when they gain or lose a category."""
        merge_versioned(
            self.table,
            build_product_dim_rows(
                self.source, get_latest_changes(changes, "product_id")
            ),
        )

    def read(self) -> DataFrame:
        """Return the current product dimension, excluding deleted rows."""
        return drop_deleted_rows(self.table.read()).select(PRODUCT_DIM.columns)


def run_order_changes_merge(
    spark: SparkSession, source_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Merge the order change feed into an order replica in batches and return the resulting orders."""
    source = ParquetSource(spark, source_dir)
    replica = OrderCopy(spark, source, new_scratch_path(spark, "orders"))
    for batch in split_by_arrival_time(source["order_changes"], num_batches):
        replica.merge(batch)
    return replica.read()


def run_product_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the product change feed into a product dimension replica and return the resulting dimension."""
    source = ParquetSource(spark, source_dir)
    replica = ProductDimCopy(spark, source, new_scratch_path(spark, "product_dim"))
    replica.merge(source["product_changes"])
    return replica.read()
