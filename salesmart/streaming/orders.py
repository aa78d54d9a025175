"""Streaming jobs that consume the order change feed, which contains duplicate and out-of-order events."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import add_elapsed_time
from salesmart.operators.changes import DELETE, INSERT, PRECEDENCE_COLUMNS
from salesmart.operators.columns import empty_table
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import measure
from salesmart.schemas import ORDER_DATABASE, SOURCE_TABLES
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import ScratchTable
from salesmart.streaming.job import StreamJob, accumulate_batch

_ORDER_VALUE_COLUMNS = ORDER_DATABASE["order_headers"].names[1:]


class OrderState(StreamJob):
    """Maintain the latest state and distinct change count of each changed order.

    Aggregation state is one row per order however often it changes, and is partially aggregated before the shuffle.
    """

    feed = "order_changes"

    @cached_property
    def table(self) -> KeyedTable:
        """The stored state per order."""
        return self.keyed_table(
            "orders",
            self.prepare(empty_table(self.spark, SOURCE_TABLES[self.feed])).schema,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        change = F.struct(
            *PRECEDENCE_COLUMNS,
            (F.col("change_op") == DELETE).alias("deleted"),
            *_ORDER_VALUE_COLUMNS,
        )
        deduped_df = stream_df.dropDuplicates(["change_id"])
        latest_df = deduped_df.groupBy("order_id").agg(
            F.max(change).alias("last"), F.count("*").alias("changes")
        )
        return latest_df.select(
            "order_id",
            F.col("last.change_id").alias("last_change_id"),
            "last.changed_at",
            "last.deleted",
            *(
                F.when(~F.col("last.deleted"), F.col(f"last.{name}")).alias(name)
                for name in _ORDER_VALUE_COLUMNS
            ),
            "changes",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch. Rows hold full state rather than deltas, so replays are idempotent."""
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyIntake(StreamJob):
    """Maintain the count and net revenue of new orders per hourly event-time window.

    An insert counts towards its own window however late it arrives, and only that window is rewritten.
    """

    feed = "order_changes"
    late_after = timedelta(hours=1)

    @cached_property
    def table(self) -> KeyedTable:
        """The stored totals per hour."""
        measure_ddl = "entries bigint, late_entries bigint, netrevenue decimal(38,4)"
        return self.keyed_table("hours", f"hour_start timestamp, {measure_ddl}")

    @cached_property
    def _order_values(self) -> KeyedTable:
        revenue_table = KeyedTable(
            self.spark, f"{self.folder}/order_values", ["order_id"]
        )
        if not revenue_table.exists():
            revenue_table.upsert(
                model.line_sums(self.source).select(
                    F.col("orderid").alias("order_id"), "netrevenue"
                )
            )
        return revenue_table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("change_op") == INSERT).dropDuplicates(
            ["change_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df, "entries") as inserts, KeySet(
            inserts.select("order_id")
        ) as order_ids:
            deltas = inserts.join(
                self._order_values.lookup(order_ids), "order_id", "left"
            ).select(
                F.window("changed_at", "1 hour")["start"].alias("hour_start"),
                F.lit(1).alias("entries"),
                (F.col("received_at") > add_elapsed_time("changed_at", self.late_after))
                .cast("int")
                .alias("late_entries"),
                "netrevenue",
            )
            accumulate_batch(self.table, deltas, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("netrevenue", measure("netrevenue"))
