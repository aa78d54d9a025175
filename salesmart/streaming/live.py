"""Streaming jobs that update the batch jobs' incremental summaries from a change feed."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.incremental.summaries import (
    KpiSummary,
    IncrementalSummary,
    StockSummary,
)
from salesmart.sources.tables import Source
from salesmart.streaming.job import StreamJob


class LiveSummary(StreamJob):
    """Merge each micro-batch into an incremental summary, publishing the new totals before the next batch.

    Spark's streaming aggregations do not support the retractions that updates and deletes require.
    """

    summary_type: ClassVar[type[IncrementalSummary]]

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        super().__init__(spark, source, folder)
        self.summary = self.summary_type(spark, source, self.folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.merge(batch_df)

    def read(self) -> DataFrame:
        return self.summary.read()


class LiveKpis(LiveSummary):
    """Maintain the six headline KPIs as orders are created, shipped, updated and deleted."""

    feed = "order_changes"
    summary_type = KpiSummary


class LiveStock(LiveSummary):
    """Maintain stock levels per category as products change."""

    feed = "product_changes"
    summary_type = StockSummary
