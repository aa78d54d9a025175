"""Append order lines to the fact table, buffering lines that arrive before their order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.changes import DELETE
from salesmart.operators.columns import union_by_name
from salesmart.operators.keys import KeySet
from salesmart.operators.ranking import first_per_group
from salesmart.operators.sieve import membership_query
from salesmart.schemas import FACT, ORDER_DATABASE
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import ScratchTable
from salesmart.sources.tables import replacing
from salesmart.streaming.job import (
    BATCH_BYTES,
    batch_fact,
    upsert_batch,
    read_table_stream,
)
from salesmart.streaming.lines import FactAppend

_ORDER = ORDER_DATABASE["order_headers"]
_LINE = ORDER_DATABASE["order_details"]


def _find_missing_or_duplicate_orders(
    order_ids: KeySet, orders: DataFrame
) -> DataFrame:
    """Return the ``order_ids`` whose row count (``copies``) in ``orders`` is not 1. Only IDs are shuffled."""
    found = order_ids.pick_roughly(orders, "order_id").select(
        "order_id", F.lit(1).alias("found")
    )
    tagged_ids = found.union(
        order_ids.as_column("order_id").withColumn("found", F.lit(0))
    )
    counts = tagged_ids.groupBy("order_id").agg(
        F.sum("found").alias("copies"), (F.min("found") == 0).alias("named")
    )
    return counts.filter(F.col("named") & (F.col("copies") != 1)).drop("named")


class LateOrderLines(FactAppend):
    """Append the lines of known orders, and buffer the rest until their order arrives in the change feed.

    The landing directory contains ``order_details`` and ``order_changes``; the latter is populated in arrival order.
    An order missing from the source takes the values of its first non-delete change; later changes are handled by
    the fact refresh. Buffered lines never expire.
    """

    @cached_property
    def arrivals(self) -> KeyedTable:
        """The orders received from the change feed."""
        return self.keyed_table("arrivals", _ORDER)

    @cached_property
    def _ever_held(self) -> KeyedTable:
        value_ddl = ", ".join(
            field.simpleString().replace(":", " ") for field in _LINE[1:]
        )
        return self.keyed_table(
            "held",
            f"order_id bigint, batch bigint, number bigint, {value_ddl}",
            key_columns=3,
        )

    def watch(
        self,
        landing_dir: str,
        batch_bytes: int = BATCH_BYTES,
        change_bytes: int | None = None,
    ) -> DataFrame:
        """Union both feeds, each limited to ``batch_bytes`` per batch. ``change_bytes`` overrides that for changes."""
        feeds = {
            "order_details": batch_bytes,
            "order_changes": change_bytes or batch_bytes,
        }
        return union_by_name(
            read_table_stream(self.spark, f"{landing_dir}/{feed}", feed, size)
            for feed, size in feeds.items()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append or buffer lines. Both tables are read at their pre-batch version, so replays are deterministic."""
        lines = batch_df.filter(F.col("change_id").isNull()).select(_LINE.names)
        upserts = batch_df.filter(F.col("change_op") != DELETE)
        with (
            KeySet(batch_df.select("order_id")) as order_ids,
            KeySet(upserts.select("order_id")) as upsert_ids,
            ScratchTable(
                self._new_orders(upserts, upsert_ids, batch_id), "new_orders"
            ) as new_orders,
        ):
            known_orders = [
                self.source["order_headers"],
                self.arrivals.lookup(order_ids, version=batch_id),
            ]
            orders = union_by_name([*known_orders, new_orders])
            released_lines = self._ever_held.lookup(upsert_ids, version=batch_id).join(
                new_orders, "order_id", "left_semi"
            )
            candidate_lines = lines.unionByName(released_lines.select(_LINE.names))
            with ScratchTable(
                _find_missing_or_duplicate_orders(order_ids, orders), "odd_orders"
            ) as anomalies:
                if not anomalies.filter(F.col("copies") > 1).isEmpty():
                    orders = orders.dropDuplicates(["order_id"])
                with batch_fact(
                    replacing(self.source, order_headers=orders),
                    candidate_lines,
                    order_ids,
                ) as fact_df:
                    self.append(fact_df, batch_id)
                with KeySet(
                    anomalies.filter(F.col("copies") == 0).select("order_id")
                ) as missing_ids:
                    unmatched_lines = missing_ids.pick(lines, "order_id").union(
                        lines.filter(F.col("order_id").isNull())
                    )
                    key_exprs = {
                        "batch": F.lit(batch_id),
                        "number": F.monotonically_increasing_id(),
                    }
                    upsert_batch(
                        self._ever_held,
                        unmatched_lines.withColumns(key_exprs),
                        batch_id,
                    )
            upsert_batch(self.arrivals, new_orders, batch_id)

    def _new_orders(
        self, upserts: DataFrame, upsert_ids: KeySet, batch_id: int
    ) -> DataFrame:
        """Return the first upsert received for each order not found in the source or an earlier batch."""
        source_orders = upsert_ids.pick(self.source["order_headers"], "order_id")
        known_orders = source_orders.unionByName(
            self.arrivals.lookup(upsert_ids, version=batch_id)
        )
        first_upserts = first_per_group(
            upserts, ["order_id"], ["received_at", "change_id"]
        )
        return first_upserts.join(known_orders, "order_id", "left_anti").select(
            _ORDER.names
        )

    def held(self) -> DataFrame:
        """Return the buffered lines whose order has not arrived yet."""
        return (
            self._ever_held.read()
            .join(self.arrivals.read(), "order_id", "left_anti")
            .select(_LINE.names)
        )

    def read(self) -> DataFrame:
        """Return the fact rows and buffered lines with their order's ``status``: known, arrived or held."""
        arrived_ids = self.arrivals.read().select(F.col("order_id").alias("orderid"))
        query = membership_query("{lines}", FACT.columns, "{arrived}", "orderid")
        status = F.when(F.col("listed"), "arrived").otherwise("known").alias("status")
        fact_df = self.spark.sql(
            query, lines=super().read(), arrived=arrived_ids
        ).select(*FACT.columns, status)
        return union_by_name(
            [
                fact_df,
                self.held()
                .toDF(*FACT.columns[: len(_LINE)])
                .withColumn("status", F.lit("held")),
            ]
        )
