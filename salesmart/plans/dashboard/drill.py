"""Drill-down and drill-through queries for the dashboard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.filters import DEFAULT_SELECTION, Selection, filter_shipped
from salesmart.operators.measures import aggregate_totals, drop_null_labels, measure
from salesmart.operators.ranking import order_by_measure, top_per_group
from salesmart.plans.dashboard.cards import SLICED_SELECTION
from salesmart.plans.dashboard.charts import RANKING_SIZE, load_default_sales
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource

# A selection that filters on both levels of every slicer.
DRILLED_SELECTION = replace(
    SLICED_SELECTION,
    product="Quenvald Fine Flour 5 kg",
    city="Port Amsel",
    employee="Ilvane",
)

_LOCATION_COLUMNS = ["country", "city"]


def top_products_per_city(lines: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return each city's top product names by order count, along with the city's total net revenue.

    The city total includes lines with a null product name.
    """
    totals = aggregate_totals(
        drop_null_labels(lines, _LOCATION_COLUMNS), [*_LOCATION_COLUMNS, "productname"]
    )
    product_totals = materialize(
        totals.select(*_LOCATION_COLUMNS, "productname", "orders", "netrevenue"),
        "city_products",
    )
    city_totals = product_totals.groupBy(_LOCATION_COLUMNS).agg(
        F.zeroifnull(F.sum("netrevenue")).cast("double").alias("city_netrevenue")
    )
    named_products = drop_null_labels(product_totals, ["productname"])
    top_products = top_per_group(
        named_products,
        _LOCATION_COLUMNS,
        order_by_measure("orders", "productname"),
        size,
    )
    return top_products.join(city_totals, _LOCATION_COLUMNS).select(
        *_LOCATION_COLUMNS,
        "position",
        "productname",
        "orders",
        measure("netrevenue"),
        "city_netrevenue",
    )


def run_top_products_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each city's net revenue and five most ordered products for the revenue map drill-down."""
    return top_products_per_city(
        load_default_sales(spark, source_dir, *_LOCATION_COLUMNS, "productname")
    )


def run_drill_through_lines(
    spark: SparkSession, source_dir: str, selection: Selection = DRILLED_SELECTION
) -> DataFrame:
    """Return order lines matching ``selection``, which by default sets every slicer level and the date range."""
    return model.analysis_view(ParquetSource(spark, source_dir), selection)


def run_filter_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines filtered by category."""
    return run_drill_through_lines(
        spark, source_dir, Selection(category=SLICED_SELECTION.category)
    )


def run_filter_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines filtered by customer country."""
    return run_drill_through_lines(
        spark, source_dir, Selection(country=SLICED_SELECTION.country)
    )


def run_filter_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines filtered by employee title."""
    return run_drill_through_lines(
        spark, source_dir, Selection(title=SLICED_SELECTION.title)
    )


def run_filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines within the dashboard's default date range."""
    return run_drill_through_lines(spark, source_dir, DEFAULT_SELECTION)


def run_filter_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines filtered by category, country, title and date range."""
    return run_drill_through_lines(spark, source_dir, SLICED_SELECTION)


def run_filter_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shipped order lines used to compute average days to ship."""
    lines = filter_shipped(model.order_lines(ParquetSource(spark, source_dir)))
    return lines.select(
        "orderid", "productid", "orderdate", "shippeddate", "daystoship"
    )
