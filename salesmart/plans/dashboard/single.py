"""Compute individual dashboard charts from the published warehouse for any filter selection."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import union_by_name
from salesmart.operators.filters import Selection
from salesmart.operators.measures import (
    drop_null_labels,
    measure,
    summarize,
    sum_columns,
)
from salesmart.plans.dashboard import charts
from salesmart.plans.dashboard.presets import match_presets, preset_orders
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import Warehouse

CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi": summarize,
    "geo": charts.revenue_by_place,
    "month": charts.monthly_trend,
    "shipper": charts.shipping_speed,
    "top_products": partial(charts.ranking, label="productname"),
    "bottom_products": partial(charts.ranking, label="productname", fewest=True),
    "category": partial(charts.performance, label="categoryname"),
    "stock": charts.stock_by_category,
    "top_employees": partial(charts.ranking, label="employeename"),
    "bottom_employees": partial(charts.ranking, label="employeename", fewest=True),
    "title": partial(charts.performance, label="title"),
    "waterfall": charts.revenue_waterfall,
    "per_order": partial(charts.revenue_per_order, label="employeename"),
}

# Charts precomputed for filter presets, mapped to their label columns and plotted measure.
_CHART_SPECS = {
    "geo": (["country", "city"], "netrevenue"),
    "category": (["categoryname"], "netrevenue"),
    "title": (["title"], "netrevenue"),
    "per_order": (["employeename"], "revenue_per_order"),
    "shipper": (["shippingcompany"], "avg_days"),
}
# Employees and shippers have low cardinality, so their charts can be rolled up from one grouping set.
_GROUPING_SETS = (
    ["country", "city"],
    ["categoryname"],
    ["title", "employeename", "shippingcompany"],
)


def chart(warehouse: Warehouse, name: str, selection: Selection) -> DataFrame:
    """Compute one of :data:`CHARTS` for ``selection``. Stock is product data, not sales data, so it is not filtered."""
    df = (
        warehouse.read(PRODUCT_DIM.name)
        if name == "stock"
        else selection.apply(warehouse.read(ANALYSIS_VIEW))
    )
    return CHARTS[name](df)


def compute_preset_charts(warehouse: Warehouse, presets: DataFrame) -> DataFrame:
    """Compute five charts per filter preset, as ``preset_id``, ``chart``, ``label``, ``sublabel`` and ``value``."""
    lines = match_presets(warehouse.read(ANALYSIS_VIEW), presets)
    with defaults(warehouse.spark, SMALL_PARTITION_SETTINGS):
        aggregates = materialize(_aggregate_preset_grouping_sets(lines), "preset_cells")
        orders = materialize(preset_orders(lines, "employeename"), "preset_orders")

    def build_chart(name: str, labels: list[str], measure_name: str) -> DataFrame:
        keys = ["preset_id", *labels]
        totals = (
            drop_null_labels(aggregates, labels)
            .groupBy(keys)
            .agg(*sum_columns(["netrevenue", "timed_lines", "total_days"]))
        )
        if measure_name == "revenue_per_order":
            totals = (
                union_by_name([totals, orders])
                .groupBy(keys)
                .agg(*sum_columns(["netrevenue", "orders"]))
            )
        values = totals.select(
            *keys, measure(measure_name).alias("value"), F.lit(name).alias("chart")
        )
        return values.withColumnsRenamed(dict(zip(labels, ["label", "sublabel"])))

    all_charts = union_by_name(
        build_chart(name, *spec) for name, spec in _CHART_SPECS.items()
    )
    return all_charts.select("preset_id", "chart", "label", "sublabel", "value")


def _aggregate_preset_grouping_sets(lines: DataFrame) -> DataFrame:
    """Aggregate all ``_GROUPING_SETS`` in one pass. Label columns outside a row's grouping set are null."""
    labels = [label for group_cols in _GROUPING_SETS for label in group_cols]
    return lines.groupingSets(
        [["preset_id", *group_cols] for group_cols in _GROUPING_SETS],
        "preset_id",
        *labels,
    ).agg(
        F.sum("netrevenue").alias("netrevenue"),
        F.count("daystoship").alias("timed_lines"),
        F.sum("daystoship").alias("total_days"),
    )


def run_stored_view_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and compute five charts from its analysis view for each filter preset."""
    warehouse = publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM)
    return compute_preset_charts(
        warehouse, ParquetSource(spark, source_dir)["filter_presets"]
    )
