"""Persisted aggregates maintained incrementally from a change feed by retracting old values and adding new ones."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label
from salesmart.operators.changes import (
    VERSION_COLUMNS,
    split_by_arrival_time,
    filter_newer_than_stored,
    drop_deleted_rows,
    with_baseline_version,
    get_latest_changes,
)
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import (
    TOTALS,
    drop_null_labels,
    measure,
    summarize,
    sum_columns,
)
from salesmart.plans.incremental.merge import NUM_BATCHES, build_product_dim_rows
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import new_scratch_path
from salesmart.sources.tables import ParquetSource, Source, replacing


class IncrementalSummary(ABC):
    """Incrementally maintained sums per group, stored in ``base_path`` and computed in full on first use.

    A ledger records the amounts and group of each order or product. A batch is first upserted into the ledger;
    the summary then advances to the ledger's version by applying the delta between the two versions. The next
    batch recovers from a failure between these steps, and replaying a batch is idempotent.

    Subclasses define the ledger's ``key``, the ``feed_key``, the ``groups`` and the ``amounts``. The first amount
    is the group's record count; the group is omitted from results once it drops to zero.
    """

    key: ClassVar[str]
    feed_key: ClassVar[str]
    groups: ClassVar[list[str]]
    amounts: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, source: Source, base_path: str):
        self.source = source
        self.ledger = KeyedTable(spark, f"{base_path}/ledger", [self.key])
        self.summary = KeyedTable(spark, f"{base_path}/summary", self.groups)
        if not self.ledger.exists():
            self.ledger.upsert(self._entries(self.initial_rows()))
        self._catch_up()

    @abstractmethod
    def initial_rows(self) -> DataFrame:
        """Return the source table as versioned rows with the key, group and amount columns."""

    @abstractmethod
    def changed_rows(
        self, latest_changes: DataFrame, changed_keys: KeySet
    ) -> DataFrame:
        """Return rows like :meth:`initial_rows` for a batch's latest change to each of ``changed_keys``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the summary formatted for reporting."""

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes, writing only the affected ledger entries and groups."""
        with KeySet(changes.select(self.feed_key)) as changed_keys:
            entries = self._entries(
                self.changed_rows(
                    get_latest_changes(changes, self.feed_key), changed_keys
                )
            )
            self.ledger.upsert(
                filter_newer_than_stored(
                    entries, self.ledger.lookup(changed_keys), [self.key]
                )
            )
        self._catch_up()

    def totals(self) -> DataFrame:
        """Return the exact amounts of all non-empty groups."""
        return self.summary.read().filter(F.col(self.amounts[0]) > 0)

    def _entries(self, df: DataFrame) -> DataFrame:
        amount_cols = (F.zeroifnull(name).alias(name) for name in self.amounts)
        return df.select(self.key, *VERSION_COLUMNS, *self.groups, *amount_cols)

    def _sum(self, entries: DataFrame) -> DataFrame:
        return (
            drop_null_labels(drop_deleted_rows(entries), self.groups)
            .groupBy(self.groups)
            .agg(*sum_columns(self.amounts))
        )

    def _catch_up(self) -> None:
        summary_version = self.summary.version()
        ledger_version = self.ledger.version()
        if summary_version is None:
            self.summary.upsert(self._sum(self.ledger.read()), ledger_version)
        elif summary_version < ledger_version:
            new_entries = self.ledger.written_since(summary_version)
            with KeySet(new_entries.select(self.key)) as changed_keys:
                self.summary.upsert(
                    self._changed_groups(
                        new_entries, self.ledger.lookup(changed_keys, summary_version)
                    ),
                    ledger_version,
                )

    def _changed_groups(
        self, new_entries: DataFrame, old_entries: DataFrame
    ) -> DataFrame:
        retractions = old_entries.withColumns(
            {name: -F.col(name) for name in self.amounts}
        )
        deltas = self._sum(new_entries.unionByName(retractions))
        stored_totals = self.summary.read().select(
            *self.groups, F.struct(*self.amounts).alias("stored")
        )
        updated_cols = (
            (F.zeroifnull(f"stored.{name}") + F.col(name)).alias(name)
            for name in self.amounts
        )
        return deltas.join(stored_totals, self.groups, "left").select(
            *self.groups, *updated_cols
        )


class OrderSummary(IncrementalSummary):
    """A summary of order totals, maintained from the ``order_changes`` feed.

    The feed never changes order lines, so they are summed per order once and each batch looks up only its own orders.
    """

    key = "orderid"
    feed_key = "order_id"

    def __init__(self, spark: SparkSession, source: Source, base_path: str):
        self.line_sums = KeyedTable(spark, f"{base_path}/line_sums", [self.key])
        if not self.line_sums.exists():
            self.line_sums.upsert(model.line_sums(source))
        super().__init__(spark, source, base_path)

    @abstractmethod
    def grouped_orders(self, source: Source) -> DataFrame:
        """Return the orders in ``source`` with the summary's grouping columns."""

    def initial_rows(self) -> DataFrame:
        return self._with_totals(
            with_baseline_version(self.source["order_headers"]), self.line_sums.read()
        )

    def changed_rows(
        self, latest_changes: DataFrame, changed_keys: KeySet
    ) -> DataFrame:
        return self._with_totals(latest_changes, self.line_sums.lookup(changed_keys))

    def _with_totals(self, headers: DataFrame, line_sums: DataFrame) -> DataFrame:
        return model.with_line_sums(
            self.grouped_orders(replacing(self.source, order_headers=headers)),
            line_sums,
            "left",
        )


class MonthlySummary(OrderSummary):
    """Order count and gross revenue per month and customer country."""

    groups = ["month", "country"]
    amounts = ["orders", "grossrevenue"]

    def grouped_orders(self, source: Source) -> DataFrame:
        return model.orders(source, "country").withColumn(
            "month", month_label("orderdate")
        )

    def read(self) -> DataFrame:
        return self.totals().select(*self.groups, *map(measure, self.amounts))


class KpiSummary(OrderSummary):
    """The six headline KPIs over all orders."""

    groups = ["scope"]
    amounts = list(TOTALS)

    def grouped_orders(self, source: Source) -> DataFrame:
        return model.orders(source).withColumn("scope", F.lit("all orders"))

    def read(self) -> DataFrame:
        return summarize(self.totals())


class StockSummary(IncrementalSummary):
    """Product counts, stock levels and stockouts per category, maintained from the ``product_changes`` feed."""

    key = "productid"
    feed_key = "product_id"
    groups = ["categoryname"]
    amounts = ["product_count", "unitsinstock", "unitsonorder", "out_of_stock"]

    def initial_rows(self) -> DataFrame:
        return self._with_stock(with_baseline_version(self.source["products"]))

    def changed_rows(
        self, latest_changes: DataFrame, changed_keys: KeySet
    ) -> DataFrame:
        return self._with_stock(latest_changes)

    def read(self) -> DataFrame:
        return self.totals()

    def _with_stock(self, versioned_products: DataFrame) -> DataFrame:
        in_stock = F.col("unitsinstock")
        amount_cols = [F.lit(1), in_stock, F.col("unitsonorder"), in_stock <= 0]
        product_dim = build_product_dim_rows(self.source, versioned_products)
        return product_dim.withColumns(
            {
                name: amount.cast("long")
                for name, amount in zip(self.amounts, amount_cols)
            }
        )


def run_monthly_summary_maintenance(
    spark: SparkSession, source_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Apply the order change feed in batches to maintain monthly order counts and gross revenue per country."""
    source = ParquetSource(spark, source_dir)
    summary = MonthlySummary(spark, source, new_scratch_path(spark, "monthly_summary"))
    for batch in split_by_arrival_time(source["order_changes"], num_batches):
        summary.merge(batch)
    return summary.read()
