"""Slicer options for the sidebar. Options come from all order lines, with no filtering or cross-filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.filters import ALL, SLICER_COLUMNS
from salesmart.operators.ordered import BlockWindow
from salesmart.operators.ranking import numbered
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import Warehouse

# Maps each slicer's parent level to its child level.
HIERARCHIES = {"category": "product", "country": "city", "title": "employee"}


def get_slicer_options(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each slicer's parent level, numbered in code point order."""
    combinations = lines.select(
        [F.col(SLICER_COLUMNS[slicer]).alias(slicer) for slicer in HIERARCHIES]
    )
    values = (
        combinations.distinct()
        .unpivot([], list(HIERARCHIES), "slicer", "value")
        .dropna()
        .distinct()
    )
    return numbered(values, ["value"], by=["slicer"]).select(
        "slicer", "position", "value"
    )


def get_order_date_bounds(lines: DataFrame) -> DataFrame:
    """Return the min and max order dates for the date picker; both are null if no line has an order date."""
    return lines.agg(
        F.min("orderdate").alias("first_date"), F.max("orderdate").alias("last_date")
    )


def sidebar(warehouse: Warehouse) -> DataFrame:
    """Return each slicer's options, with "All" at position 0, and the two bounds of the ``date`` slicer."""

    def build_option(slicer: str, position: int, value: Column) -> Column:
        return F.struct(
            F.lit(slicer).alias("slicer"),
            F.lit(position).alias("position"),
            value.alias("value"),
        )

    lines = warehouse.read(ANALYSIS_VIEW)
    default_options = F.array(
        *(build_option(slicer, 0, F.lit(ALL)) for slicer in HIERARCHIES),
        build_option("date", 1, F.col("first_date").cast("string")),
        build_option("date", 2, F.col("last_date").cast("string")),
    )
    return (
        get_order_date_bounds(lines)
        .select(F.inline(default_options))
        .unionByName(get_slicer_options(lines))
    )


def get_hierarchy_options(lines: DataFrame) -> DataFrame:
    """Return each slicer's child options per parent value, with their order line counts."""
    pairs = [
        F.struct(
            F.lit(f"{parent}_{child}").alias("slicer"),
            F.col(SLICER_COLUMNS[parent]).alias("parent"),
            F.col(SLICER_COLUMNS[child]).alias("child"),
        )
        for parent, child in HIERARCHIES.items()
    ]
    exploded_pairs = lines.select(F.inline(F.array(*pairs))).dropna()
    line_counts = exploded_pairs.groupBy("slicer", "parent", "child").agg(
        F.count("*").alias("lines")
    )
    # Use a block window to handle skew: one category may contain a large share of all products.
    options = BlockWindow(by=["slicer", "parent"], order=["child"]).numbered(
        line_counts
    )
    return options.select(
        "slicer", "parent", "child", F.col("position").cast("int"), "lines"
    )


def run_slicer_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the selectable categories, countries and titles."""
    return get_slicer_options(
        model.order_lines(ParquetSource(spark, source_dir), *SLICER_COLUMNS.values())
    )


def run_order_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest and latest order dates across all order lines."""
    return get_order_date_bounds(model.order_totals(ParquetSource(spark, source_dir)))


def run_dashboard_sidebar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and return the options for the three slicers and the date picker."""
    return sidebar(publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM))


def run_slicer_hierarchy_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the drill-down options: products by category, cities by country and employees by title."""
    return get_hierarchy_options(
        model.order_lines(ParquetSource(spark, source_dir), *SLICER_COLUMNS.values())
    )
