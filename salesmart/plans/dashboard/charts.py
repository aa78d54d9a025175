"""The dashboard's charts and tables, one function each.

``sales`` holds already filtered order lines or totals. Charts group by display name, so entities that share a
name are aggregated together and rows with a null name are excluded from that chart. The ``run_`` functions
return a single chart's data in display order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.labels import round_half_even
from salesmart.operators.filters import DEFAULT_SELECTION
from salesmart.operators.measures import (
    PERFORMANCE,
    aggregate_totals,
    drop_null_labels,
    measure,
    summarize,
    summarize_monthly,
    sum_columns,
)
from salesmart.operators.ranking import order_by_measure, top_per_group
from salesmart.sources.tables import ParquetSource

RANKING_SIZE = 5
STOCK = ("unitsinstock", "unitsonorder")


def revenue_by_place(sales: DataFrame) -> DataFrame:
    """Return net revenue per customer country and city."""
    return summarize(sales, ["country", "city"], ["netrevenue"])


def monthly_trend(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return order count and gross revenue per month."""
    return summarize_monthly(sales, by, ["orders", "grossrevenue"])


def shipping_speed(sales: DataFrame) -> DataFrame:
    """Return average days to ship per shipping company, weighting each order by its line count."""
    return summarize(sales, ["shippingcompany"], ["avg_days"])


def count_orders_by(sales: DataFrame, *labels: str) -> DataFrame:
    """Count distinct orders grouped by ``labels``. An order counts once in each group it appears in."""
    return summarize(sales, labels, ["orders"])


def performance(sales: DataFrame, label: str) -> DataFrame:
    """Return order count, quantity, gross revenue, discount amount and net revenue per ``label``."""
    return summarize(sales, [label], PERFORMANCE)


def revenue_per_order(sales: DataFrame, label: str) -> DataFrame:
    """Return net revenue per order for each ``label``, both unrounded and rounded for the bar label."""
    order_values = summarize(sales, [label], ["revenue_per_order"])
    return order_values.withColumn(
        "rounded", round_half_even(F.col("revenue_per_order"))
    )


def ranking(
    sales: DataFrame, label: str, fewest: bool = False, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the ``size`` labels with the most (or ``fewest``) orders, excluding labels with no sales."""
    return (
        count_orders_by(sales, label)
        .orderBy(order_by_measure("orders", label, ascending=fewest))
        .limit(size)
    )


def rank_top_and_bottom(
    sales: DataFrame, label: str, by: Sequence[str] = (), size: int = RANKING_SIZE
) -> DataFrame:
    """Compute top and bottom rankings per ``by`` group from one aggregation. With few labels, they overlap."""
    order_counts = count_orders_by(sales, *by, label).withColumn(
        "ranking", F.explode(F.lit(["top", "bottom"]))
    )
    sort_key = F.when(F.col("ranking") == "top", -F.col("orders")).otherwise(
        F.col("orders")
    )
    ranked = top_per_group(order_counts, [*by, "ranking"], [sort_key, label], size)
    return ranked.select(*by, "ranking", "position", label, "orders")


def stock_by_category(products: DataFrame) -> DataFrame:
    """Return units in stock and on order per category.

    Stock comes from the product dimension and ignores all filters. The analysis view repeats a product's
    stock on each of its order lines, so it must never be summed there.
    """
    return (
        drop_null_labels(products, ["categoryname"])
        .groupBy("categoryname")
        .agg(*sum_columns(STOCK))
        .fillna(0, STOCK)
    )


def revenue_waterfall(sales: DataFrame) -> DataFrame:
    """Return net revenue by employee title as waterfall steps with cumulative start and end values."""
    title_totals = aggregate_totals(drop_null_labels(sales, ["title"]), ["title"])
    delta = F.zeroifnull("netrevenue")
    title_window = Window.orderBy("title")
    running_total = F.sum(delta).over(title_window)
    return title_totals.select(
        F.row_number().over(title_window).alias("step"),
        "title",
        measure("netrevenue"),
        (running_total - delta).cast("double").alias("start_value"),
        running_total.cast("double").alias("end_value"),
        F.when(delta < 0, "decrease").otherwise("increase").alias("direction"),
    )


def load_default_sales(
    spark: SparkSession, source_dir: str, *attributes: str
) -> DataFrame:
    """Load sales with the given ``attributes``, filtered by the dashboard's default selection."""
    return model.sales(
        ParquetSource(spark, source_dir), *attributes, selection=DEFAULT_SELECTION
    )


def run_revenue_by_country_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue per customer country and city for the revenue map."""
    return revenue_by_place(
        load_default_sales(spark, source_dir, "country", "city")
    ).orderBy("country", "city")


def run_monthly_orders_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count and gross revenue per month, in chronological order."""
    return monthly_trend(load_default_sales(spark, source_dir)).orderBy("month")


def run_days_to_ship_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average days to ship per shipping company, fastest first."""
    shipping_times = shipping_speed(
        load_default_sales(spark, source_dir, "shippingcompany")
    )
    return shipping_times.orderBy(
        order_by_measure("avg_days", "shippingcompany", ascending=True)
    )


def run_orders_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct orders per product name."""
    return count_orders_by(
        load_default_sales(spark, source_dir, "productname"), "productname"
    )


def run_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five products with the most orders."""
    return ranking(load_default_sales(spark, source_dir, "productname"), "productname")


def run_bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five products with the fewest orders, excluding those with no sales."""
    return ranking(
        load_default_sales(spark, source_dir, "productname"), "productname", fewest=True
    )


def run_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, quantity and revenue per category."""
    return performance(
        load_default_sales(spark, source_dir, "categoryname"), "categoryname"
    ).orderBy("categoryname")


def run_stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units in stock and on order per category."""
    return stock_by_category(
        model.product_dim(ParquetSource(spark, source_dir))
    ).orderBy("categoryname")


def run_units_in_stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units in stock per category for the stock chart."""
    return run_stock_by_category(spark, source_dir).select(
        "categoryname", "unitsinstock"
    )


def run_orders_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct orders per employee first name."""
    return count_orders_by(
        load_default_sales(spark, source_dir, "employeename"), "employeename"
    )


def run_top_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five employees with the most orders."""
    return ranking(
        load_default_sales(spark, source_dir, "employeename"), "employeename"
    )


def run_bottom_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five employees with the fewest orders, excluding those with no sales."""
    return ranking(
        load_default_sales(spark, source_dir, "employeename"),
        "employeename",
        fewest=True,
    )


def run_title_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, quantity and revenue per employee title."""
    return performance(load_default_sales(spark, source_dir, "title"), "title").orderBy(
        "title"
    )


def run_net_revenue_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue per employee title."""
    return run_title_performance(spark, source_dir).select("title", "netrevenue")


def run_revenue_per_order_by_employee(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return net revenue per order for each employee, highest first."""
    order_values = revenue_per_order(
        load_default_sales(spark, source_dir, "employeename"), "employeename"
    )
    return order_values.orderBy(order_by_measure("revenue_per_order", "employeename"))


def run_revenue_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue by employee title for the waterfall chart."""
    return revenue_waterfall(load_default_sales(spark, source_dir, "title"))
