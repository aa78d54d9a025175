"""Streaming jobs that consume order lines."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import model
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import (
    PERFORMANCE,
    SUMS,
    drop_null_labels,
    measure,
    sum_columns,
)
from salesmart.plans.migration.publish import publish_views
from salesmart.schemas import FACT, STAR_TABLES
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import ScratchTable
from salesmart.sources.staging import watch_csv
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.job import (
    BATCH_BYTES,
    StreamJob,
    accumulate_batch,
    batch_fact,
    upsert_batch,
)


class FactAppend(StreamJob):
    """Enrich incoming order lines and append them to the warehouse fact table exactly once.

    The fact table is created if it does not exist. Lines with no matching order on arrival are dropped; see
    :class:`salesmart.streaming.late_lines.LateOrderLines` for a job that buffers them instead.
    """

    feed = "order_details"

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, warehouse: Warehouse
    ):
        super().__init__(spark, source, folder)
        self.fact = StoredFact(warehouse).created()
        publish_views(
            warehouse, [table for table in STAR_TABLES if warehouse.has(table.name)]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with KeySet(batch_df.select("order_id")) as order_ids, batch_fact(
            self.source, batch_df, order_ids
        ) as fact_df:
            self.append(fact_df, batch_id)

    def append(self, fact_df: DataFrame, batch_id: int) -> None:
        """Append a batch's fact rows with an idempotency key that is unique across jobs writing to the table."""
        job_id = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        self.fact.append(fact_df, f"stream_{job_id}_{batch_id}")

    def read(self) -> DataFrame:
        return self.fact.read().select(FACT.columns)


class StagingIngest(FactAppend):
    """Load each fact CSV file from a staging directory into the warehouse fact table exactly once.

    Files must appear atomically, for example by being moved into the directory. No static tables are required.
    """

    def watch(self, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        return watch_csv(self.spark, landing_dir, FACT, batch_bytes)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Input partitions are planned before the writer can request smaller ones. At Spark's default partition size,
        # a task would decode millions of wide rows and spill them all while sorting by month.
        with defaults(self.spark, SMALL_PARTITION_SETTINGS):
            return super().start(stream_df, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(batch_df, batch_id)


class CategoryPerformance(StreamJob):
    """Maintain the exact distinct order count, quantity and revenue per category.

    The first line of each (order, category) pair increments ``orders``. Previously seen pairs are stored in a table,
    and each batch looks up only its own orders.
    """

    feed = "order_details"

    @cached_property
    def table(self) -> KeyedTable:
        """The stored totals per category."""
        measure_ddl = ", ".join(f"{name} decimal(38,4)" for name in SUMS[1:])
        return self.keyed_table(
            "categories",
            f"categoryname string, orders bigint, quantity bigint, {measure_ddl}",
        )

    @cached_property
    def _seen(self) -> KeyedTable:
        return self.keyed_table(
            "seen", "orderid bigint, categoryname string", key_columns=2
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = self._seen.key
        with KeySet(batch_df.select("order_id")) as order_ids, KeySet(
            batch_df.select("product_id")
        ) as product_ids:
            source = {
                "order_details": batch_df,
                "order_headers": order_ids.pick(
                    self.source["order_headers"], "order_id"
                ),
                "products": product_ids.pick(self.source["products"], "product_id"),
                "categories": self.source["categories"],
            }
            lines = drop_null_labels(
                model.order_lines(source, "categoryname"), ["categoryname"]
            )
            seen_pairs = self._seen.lookup(order_ids, version=batch_id).withColumn(
                "orders", F.lit(0)
            )
            sums = (
                lines.groupBy(key_cols)
                .agg(*sum_columns(SUMS))
                .join(seen_pairs, key_cols, "left")
                .fillna(1, ["orders"])
            )
            with ScratchTable(sums, "order_categories") as deltas:
                upsert_batch(
                    self._seen,
                    deltas.filter(F.col("orders") == 1).select(key_cols),
                    batch_id,
                )
                accumulate_batch(self.table, deltas, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select("categoryname", *map(measure, PERFORMANCE))
