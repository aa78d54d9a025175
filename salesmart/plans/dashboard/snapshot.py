"""A cached snapshot of the analysis data that keeps the reports on a dashboard page consistent."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.columns import union_by_name
from salesmart.operators.measures import LINE_INPUTS, summarize
from salesmart.schemas import FACT
from salesmart.sources.scratch import ScratchTable, materialize
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

REPORT_LABELS = ("country", "title")


class Snapshot:
    """A cached copy of selected columns of a warehouse table or view, updated only by :meth:`refresh`.

    Caching alone is not enough: Spark invalidates the cache when the table is replaced and recomputes lost blocks
    from the table's current contents. This cache is therefore backed by its own files. Use it as a context manager.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, columns: Sequence[str] = ("*",)
    ):
        self.warehouse = warehouse
        self.name = name
        self.columns = list(columns)
        self.generation = 1
        self._copy = self._load()
        self._loaded_at = time.monotonic()

    @property
    def rows(self) -> DataFrame:
        """The current generation's rows. Materialize any results before the next refresh releases this data."""
        return self._copy.rows

    def refresh(self) -> None:
        """Reload from the warehouse, then release the old copy. If loading fails, the old copy is retained."""
        self.warehouse.spark.catalog.refreshTable(self.warehouse.qualified(self.name))
        new_copy = self._load()
        self.release()
        self._copy, self._loaded_at = new_copy, time.monotonic()
        self.generation += 1

    def refresh_if_older(self, seconds: float = 600) -> None:
        """Refresh if the snapshot is at least ``seconds`` old. Call between page loads to bound staleness."""
        if time.monotonic() - self._loaded_at >= seconds:
            self.refresh()

    def release(self) -> None:
        """Unpersist the current copy and delete its files."""
        self._copy.rows.unpersist()
        self._copy.drop()

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def _load(self) -> ScratchTable:
        table = ScratchTable(
            self.warehouse.read(self.name).select(self.columns), "snapshot"
        )
        table.rows.persist()
        return table


def serve_reports(
    snapshot: Snapshot, labels: Sequence[str] = REPORT_LABELS
) -> DataFrame:
    """Materialize order counts and net revenue by each of ``labels`` from the snapshot's current generation."""
    reports = union_by_name(
        summarize(snapshot.rows, [label], ["orders", "netrevenue"]).select(
            F.lit(snapshot.generation).alias("generation"),
            F.lit(label).alias("report"),
            F.col(label).alias("label"),
            "orders",
            "netrevenue",
        )
        for label in labels
    )
    return materialize(reports, "reports")


def _store_report_lines(source: Source, warehouse: Warehouse) -> None:
    lines = model.order_lines(source, *REPORT_LABELS)
    warehouse.replace_table(FACT.name, lines.select(*LINE_INPUTS, *REPORT_LABELS))


def run_cached_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serve the country and title reports from a single snapshot of the stored order lines."""
    warehouse = Warehouse.in_scratch(spark)
    _store_report_lines(ParquetSource(spark, source_dir), warehouse)
    with Snapshot(warehouse, FACT.name) as snapshot:
        return serve_reports(snapshot)


def run_dashboard_snapshot_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take a snapshot, reload the warehouse, and serve both reports before and after refreshing the snapshot."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    _store_report_lines(source, warehouse)
    with Snapshot(warehouse, FACT.name) as snapshot:
        _store_report_lines(model.with_order_changes_applied(source), warehouse)
        stale_reports = serve_reports(snapshot)
        snapshot.refresh()
        return stale_reports.unionByName(serve_reports(snapshot))
