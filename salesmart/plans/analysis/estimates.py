"""Approximate metrics from sketches and samples, for cases where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.functions.sketches import distinct_sketch, in_sample
from salesmart.operators.measures import LINE_INPUTS, aggregate_totals, drop_null_labels
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

REACH_TABLE = "customer_reach_sketches"
SAMPLE_TABLE = "order_lines_sample"


def monthly_reach_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of customers per category and month."""
    valid_lines = drop_null_labels(lines, ["categoryname", "customer_id", "orderdate"])
    return valid_lines.groupBy(
        "categoryname", month_start_date("orderdate").alias("month")
    ).agg(
        F.count("*").alias("lines"),
        distinct_sketch(F.col("customer_id")).alias("customers"),
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, quarter, year and all time.

    Distinct counts are not additive, but their sketches can be merged, which avoids rescanning the order lines.
    """
    periods = F.create_map(
        *(F.lit("month"), month_label("month")),
        *(F.lit("quarter"), F.date_format("month", "yyyy-'Q'Q")),
        *(F.lit("year"), F.date_format("month", "yyyy")),
        *(F.lit("all"), F.lit("all")),
    )
    exploded = sketches.select("*", F.explode(periods).alias("grain", "period"))
    return exploded.groupBy("categoryname", "grain", "period").agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )


def order_value_quantiles(
    order_totals: DataFrame,
    label: str,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of net revenue per order by ``label``, with a rank error of at most ``1 / accuracy``."""
    order_value = F.zeroifnull("netrevenue").cast("double")
    quantiles = F.percentile_approx(
        order_value, [percentile / 100 for percentile in percentiles], accuracy
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias(
        "quantiles"
    )
    summary = (
        drop_null_labels(order_totals, [label])
        .groupBy(label)
        .agg(F.count("*").alias("orders"), quantile_map)
    )
    exploded = summary.select(
        label, "orders", F.explode("quantiles").alias("percentile", "order_value")
    )
    return exploded.select(label, "percentile", "orders", "order_value")


def sample_orders(lines: DataFrame, one_in: int) -> DataFrame:
    """Deterministically sample about ``1 / one_in`` of the orders, keeping all lines of each sampled order."""
    return lines.filter(in_sample(F.col("orderid"), one_in))


def category_preview(
    sample: DataFrame, categories: DataFrame, one_in: int
) -> DataFrame:
    """Estimate orders and net revenue for each of ``categories`` by scaling up a sample of complete orders."""

    def extrapolate(column: str) -> Column:
        return F.zeroifnull(column) * one_in

    return categories.join(
        aggregate_totals(sample, ["categoryname"]), "categoryname", "left"
    ).select(
        "categoryname",
        F.zeroifnull("orders").alias("sampled_orders"),
        extrapolate("orders").alias("orders_estimate"),
        extrapolate("netrevenue").cast("double").alias("netrevenue_estimate"),
    )


def publish_reach_sketches(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the monthly customer sketch table and return the stored result."""
    return warehouse.replace_table(
        REACH_TABLE, monthly_reach_sketches(model.order_lines(source, "categoryname"))
    )


def publish_sample(source: Source, warehouse: Warehouse, one_in: int = 10) -> DataFrame:
    """Overwrite the order line sample table and return the stored result."""
    sampled = sample_orders(model.order_lines(source, "categoryname"), one_in)
    return warehouse.replace_table(
        SAMPLE_TABLE,
        sampled.select(*LINE_INPUTS, "productid", "orderdate", "categoryname"),
    )


def run_approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly customer sketches per category, and estimate reach for any period from them."""
    return customer_reach(
        publish_reach_sketches(
            ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
        )
    )


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each country."""
    return order_value_quantiles(
        model.order_totals(ParquetSource(spark, source_dir), "country"), "country"
    )


def run_sampled_category_preview(
    spark: SparkSession, source_dir: str, one_in: int = 10
) -> DataFrame:
    """Store a sample of complete orders (10% by default), and estimate each category's sales from it."""
    source = ParquetSource(spark, source_dir)
    categories = (
        model.order_lines(source, "categoryname")
        .select("categoryname")
        .dropna()
        .distinct()
    )
    return category_preview(
        publish_sample(source, Warehouse.in_scratch(spark), one_in), categories, one_in
    )
