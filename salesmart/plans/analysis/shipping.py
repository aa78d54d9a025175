"""Shipping time and order backlog reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.operators.intervals import daily_balances, delta_event
from salesmart.operators.measures import drop_null_labels, sum_columns
from salesmart.sources.tables import ParquetSource, Source


def _dated_orders(source: Source) -> DataFrame:
    return drop_null_labels(
        model.orders(source, "shippingcompany"), ["shippingcompany", "orderdate"]
    )


def shipping_percentiles(
    source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of days to ship per shipping company and month, counting each order once.

    Percentiles are derived from a histogram of whole days, which stays small regardless of order volume.
    """
    group_cols = ["shippingcompany", "month"]
    days = F.col("daystoship")
    orders = _dated_orders(source).withColumn("month", month_start_date("orderdate"))
    histogram = orders.groupBy(*group_cols, days).agg(
        F.count("*").alias("orders"), F.count(days).alias("shipped_orders")
    )
    cumulative = histogram.withColumns(
        {
            "as_fast": F.sum("shipped_orders").over(
                Window.partitionBy(group_cols).orderBy(days)
            ),
            "all_shipped": F.sum("shipped_orders").over(Window.partitionBy(group_cols)),
        }
    )

    def build_percentile_expr(percentile: int) -> Column:
        meets_threshold = F.col("as_fast") * 100 >= F.col("all_shipped") * percentile
        return F.min(F.when(meets_threshold, days)).alias(f"p{percentile}_days")

    summary = cumulative.groupBy(group_cols).agg(
        *sum_columns(["orders", "shipped_orders"]),
        *map(build_percentile_expr, percentiles),
        F.max(days).alias("max_days"),
    )
    return summary.withColumn("month", month_label("month"))


def order_backlog(source: Source) -> DataFrame:
    """Compute the daily count and net revenue of open (placed but unshipped) orders per shipping company."""
    order_date = F.col("orderdate")
    shipped_date = F.col("shippeddate")
    backlog_orders = _dated_orders(source).filter(
        shipped_date.isNull() | (shipped_date > order_date)
    )
    net = F.zeroifnull("netrevenue")
    deltas = F.array(
        delta_event(order_date, open_orders=1, open_netrevenue=net),
        delta_event(shipped_date, open_orders=-1, open_netrevenue=-net),
    )
    events = model.with_totals(backlog_orders, source, "left").select(
        "shippingcompany", F.inline(deltas)
    )
    balances = daily_balances(
        drop_null_labels(events, ["day"]),
        "shippingcompany",
        model.last_order_date(source),
    )
    return balances.withColumn(
        "open_netrevenue", F.col("open_netrevenue").cast("double")
    )


def run_shipping_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the median and upper percentiles of days to ship per shipping company and month."""
    return shipping_percentiles(ParquetSource(spark, source_dir))


def run_open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the daily backlog of unshipped orders per shipping company."""
    return order_backlog(ParquetSource(spark, source_dir))
