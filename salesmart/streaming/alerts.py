"""Match new orders to their shipments and flag those that miss the shipping deadline."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import add_elapsed_time
from salesmart.operators.changes import DELETE, INSERT
from salesmart.operators.joins import join_grouped
from salesmart.operators.keys import KeySet
from salesmart.sources.keyed_table import KeyedTable
from salesmart.streaming.job import StreamJob, upsert_batch


class ShippingAlerts(StreamJob):
    """Maintain the shipping status of each inserted order: on_time, late, cancelled, overdue or waiting.

    A shipment may arrive before its order, and a late insert may move ``entered_at`` back so that an earlier
    shipment becomes valid. Bounded state cannot handle this, so events are appended to a log and the status of each
    order in a batch is recomputed from it. Orders are also recomputed when the stream's event time (its maximum
    ``changed_at``) passes their deadline. Each batch's files are sorted by order ID and cover a short time range,
    so both lookups skip most of the log.
    """

    feed = "order_changes"
    allowed = timedelta(days=10)

    @cached_property
    def table(self) -> KeyedTable:
        """The stored status per order."""
        return self.keyed_table(
            "status",
            "order_id bigint, entered_at timestamp, shipped_at timestamp, status string",
        )

    @cached_property
    def _clock(self) -> KeyedTable:
        return self.keyed_table("clock", "feed string, changed_at timestamp")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the batch and update statuses. Replays are safe because duplicates do not affect min/max aggregates."""
        operation = F.col("change_op")
        changed_at = F.col("changed_at")
        events = batch_df.select(
            "order_id",
            "changed_at",
            (operation == INSERT).alias("enters"),
            ((operation != DELETE) & F.col("shipped_date").isNotNull()).alias("ships"),
            (operation == DELETE).alias("cancels"),
        )
        events.sortWithinPartitions("order_id").write.mode("append").parquet(
            f"{self.folder}/events"
        )
        event_log = self.spark.read.schema(events.schema).parquet(
            f"{self.folder}/events"
        )

        prev_clock_df = self._clock.read(version=batch_id).select(changed_at)
        prev_time = _max_changed_at(prev_clock_df)
        event_time = _max_changed_at(prev_clock_df.union(batch_df.select(changed_at)))
        expiring = event_log.filter(
            F.col("enters")
            & changed_at.between(
                *(add_elapsed_time(t, -self.allowed) for t in (prev_time, event_time))
            )
        )
        with KeySet(
            batch_df.select("order_id").union(expiring.select("order_id"))
        ) as order_ids:
            upsert_batch(
                self.table,
                self._judge(order_ids.pick(event_log, "order_id"), event_time),
                batch_id,
            )
        clock_df = self.spark.range(1).select(
            F.lit(self.feed).alias("feed"), event_time.alias("changed_at")
        )
        upsert_batch(self._clock, clock_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _judge(self, events: DataFrame, event_time: Column) -> DataFrame:
        """Compute the shipping status per order. ``events`` must contain each order's full history."""
        entries = (
            events.filter("enters")
            .groupBy("order_id")
            .agg(F.min("changed_at").alias("entered_at"))
        )
        since_entry = join_grouped(events, entries, ["order_id"]).filter(
            F.col("changed_at") >= F.col("entered_at")
        )
        outcomes = since_entry.groupBy("order_id", "entered_at").agg(
            F.min(F.when(F.col("ships"), F.col("changed_at"))).alias("shipped_at"),
            F.bool_or("cancels").alias("cancelled"),
        )
        status = (
            F.when(F.col("shipped_at") <= self._deadline, "on_time")
            .when(F.col("shipped_at").isNotNull(), "late")
            .when(F.col("cancelled"), "cancelled")
            .when(event_time > self._deadline, "overdue")
            .otherwise("waiting")
        )
        return outcomes.select(
            "order_id", "entered_at", "shipped_at", status.alias("status")
        )

    @property
    def _deadline(self) -> Column:
        return add_elapsed_time("entered_at", self.allowed)


def _max_changed_at(df: DataFrame) -> Column:
    """Return the maximum ``changed_at`` as a literal, so filters on it can be pushed down to the scan."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max("changed_at"))).first()[0]).cast("long")
    )
