"""The three dashboard pages, each built from the published warehouse as a single table of panels.

Each row has a ``panel`` and a ``position`` within it. Columns that the panel does not use are null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start_date
from salesmart.operators.columns import union_by_name
from salesmart.operators.filters import DEFAULT_SELECTION, Selection
from salesmart.operators.measures import KPIS, PERFORMANCE, aggregate_totals, summarize
from salesmart.operators.ordered import BlockWindow
from salesmart.operators.ranking import numbered
from salesmart.plans.dashboard import charts
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.sources.scratch import materialize
from salesmart.sources.warehouse import Warehouse


def _build_panel(
    name: str, chart: DataFrame, label: str, rank: Column | None = None
) -> DataFrame:
    """Convert a chart to a panel with sort keys ``rank`` (nulls last) and ``label``."""
    default_rank = F.lit(math.inf)
    panel_columns = {
        "panel": F.lit(name),
        "rank": default_rank if rank is None else F.coalesce(rank, default_rank),
    }
    return chart.withColumns(panel_columns).withColumnRenamed(label, "label")


def _union_rankings_with_panels(
    sales: DataFrame, label: str, *panels: DataFrame
) -> DataFrame:
    """Union the top and bottom rankings for ``label`` with small ``panels``, numbering each panel's rows."""
    rankings = charts.rank_top_and_bottom(sales, label).withColumnsRenamed(
        {"ranking": "panel", label: "label"}
    )
    return union_by_name(
        [rankings, numbered(union_by_name(panels), ["rank", "label"], by=["panel"])]
    )


def _preaggregate_by_order_attributes(
    lines: DataFrame, *order_attributes: str
) -> DataFrame:
    """Materialize totals grouped by ``order_attributes`` in a single pass over ``lines``.

    Each order belongs to exactly one group, so all panels of a page can be rolled up from these totals.
    """
    return materialize(aggregate_totals(lines, order_attributes), "page_cells")


def overview_page(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Build the ``kpi`` (cards), ``geo`` (map), ``month`` (trend) and ``shipper`` (days to ship) panels."""
    lines = selection.apply(warehouse.read(ANALYSIS_VIEW)).withColumn(
        "orderdate", month_start_date("orderdate")
    )
    totals = _preaggregate_by_order_attributes(
        lines, "country", "city", "orderdate", "shippingcompany"
    )
    panels = [
        summarize(totals).withColumn("panel", F.lit("kpi")),
        _build_panel(
            "geo",
            charts.revenue_by_place(totals).withColumnRenamed("city", "sublabel"),
            "country",
        ),
        _build_panel("month", charts.monthly_trend(totals), "month"),
        _build_panel(
            "shipper",
            charts.shipping_speed(totals),
            "shippingcompany",
            rank=F.col("avg_days"),
        ),
    ]
    # Use BlockWindow: the map has one row per city, so unlike the other pages this one grows with the customer base.
    page = BlockWindow(by=["panel"], order=["rank", "label", "sublabel"]).numbered(
        union_by_name(panels)
    )
    return page.select(
        "panel", F.col("position").cast("int"), "label", "sublabel", *KPIS
    )


def product_page(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Build the ``top`` and ``bottom`` (products by orders), ``category`` (performance) and ``stock`` panels."""
    lines = selection.apply(warehouse.read(ANALYSIS_VIEW))
    page = _union_rankings_with_panels(
        lines,
        "productname",
        _build_panel(
            "category", charts.performance(lines, "categoryname"), "categoryname"
        ),
        _build_panel(
            "stock",
            charts.stock_by_category(warehouse.read(PRODUCT_DIM.name)),
            "categoryname",
        ),
    )
    return page.select("panel", "position", "label", *PERFORMANCE, *charts.STOCK)


def employee_page(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Build the ``top`` and ``bottom`` (employees by orders), ``title`` (performance) and ``per_order`` panels."""
    totals = _preaggregate_by_order_attributes(
        selection.apply(warehouse.read(ANALYSIS_VIEW)), "title", "employeename"
    )
    order_values = charts.revenue_per_order(totals, "employeename")
    page = _union_rankings_with_panels(
        totals,
        "employeename",
        _build_panel("title", charts.performance(totals, "title"), "title"),
        _build_panel(
            "per_order", order_values, "employeename", rank=-F.col("revenue_per_order")
        ),
    )
    return page.select(
        "panel", "position", "label", *PERFORMANCE, "revenue_per_order", "rounded"
    )


PAGES = {"overview": overview_page, "product": product_page, "employee": employee_page}


def run_dashboard_overview_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and compute the overview page for the default selection."""
    return overview_page(
        publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM), DEFAULT_SELECTION
    )


def run_dashboard_product_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and compute the category and product page for the default selection."""
    return product_page(
        publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM), DEFAULT_SELECTION
    )


def run_dashboard_employee_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and compute the employee page for the default selection."""
    return employee_page(
        publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM), DEFAULT_SELECTION
    )
