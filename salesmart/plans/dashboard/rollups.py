"""Two-level rollups with subtotals and a grand total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.columns import union_by_name
from salesmart.operators.filters import SLICER_COLUMNS
from salesmart.operators.measures import (
    PERFORMANCE,
    aggregates_for,
    drop_null_labels,
    measure,
    sum_columns,
)
from salesmart.operators.parallelism import initial_partitions_conf
from salesmart.plans.dashboard.charts import STOCK, load_default_sales
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource


def rollup(
    df: DataFrame, parent_level: str, child_level: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute ``aggregates`` at two slicer levels and as a grand total, identified by the ``level`` column.

    Rows with a null parent label are dropped at every level, while a null child label forms its own group.
    Unlike ``DataFrame.rollup``, this keeps an order's lines co-located, so the distinct count avoids shuffling
    all lines, and it returns a grand total row even for empty input.
    """
    parent = SLICER_COLUMNS[parent_level]
    child = SLICER_COLUMNS[child_level]
    group_keys = ["level", parent, child]

    def build_level_key(name: str, *group_columns: str) -> Column:
        labels = (
            F.col(label) if label in group_columns else F.lit(None).alias(label)
            for label in (parent, child)
        )
        return F.struct(F.lit(name).alias("level"), *labels)

    level_keys = F.inline(
        F.array(
            build_level_key(child_level, parent, child),
            build_level_key(parent_level, parent),
            build_level_key("total"),
        )
    )
    exploded = drop_null_labels(df, [parent]).select(
        level_keys, *(name for name in df.columns if name not in group_keys)
    )
    totals = exploded.groupBy(group_keys).agg(*aggregates)
    empty_total = df.sparkSession.range(1).select(F.lit("total").alias("level"))
    return (
        union_by_name([totals, empty_total])
        .groupBy(group_keys)
        .agg(*sum_columns(totals.columns[len(group_keys) :]))
    )


def compute_performance_rollup(
    sales: DataFrame, parent_level: str, child_level: str
) -> DataFrame:
    """Compute orders, quantity and revenue at each level. Distinct order counts are not additive across levels."""
    totals = rollup(sales, parent_level, child_level, aggregates_for(sales))
    return totals.select(
        "level",
        SLICER_COLUMNS[parent_level],
        SLICER_COLUMNS[child_level],
        *map(measure, PERFORMANCE),
    )


def compute_stock_rollup(products: DataFrame) -> DataFrame:
    """Sum units in stock and on order per product name, per category and in total."""
    return rollup(products, "category", "product", sum_columns(STOCK)).fillna(0, STOCK)


def bound_partition_size(report: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bound the shuffle partition size of a ``report`` that has up to one group per ``catalog`` row.

    Aggregations read their partition count from the session at execution time. If that count is too low, the
    report is eagerly materialized to scratch storage with a higher one.
    """
    if not (partition_conf := initial_partitions_conf(catalog)):
        return report
    with defaults(report.sparkSession, SMALL_PARTITION_SETTINGS | partition_conf):
        return materialize(report, "rollup")


def run_category_product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales performance per product, with category subtotals and a grand total."""
    sales = load_default_sales(spark, source_dir, "categoryname", "productname")
    catalog = ParquetSource(spark, source_dir)["products"]
    return bound_partition_size(
        compute_performance_rollup(sales, "category", "product"), catalog
    )


def run_title_employee_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales performance per employee, with title subtotals and a grand total."""
    return compute_performance_rollup(
        load_default_sales(spark, source_dir, "title", "employeename"),
        "title",
        "employee",
    )


def run_stock_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stock per product, with category subtotals and a grand total."""
    return compute_stock_rollup(model.product_dim(ParquetSource(spark, source_dir)))
