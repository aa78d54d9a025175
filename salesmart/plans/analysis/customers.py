"""Customer value and cohort retention reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_number, month_start_date
from salesmart.functions.revenue import safe_divide
from salesmart.operators.filters import DEFAULT_SELECTION
from salesmart.operators.measures import (
    aggregate_totals,
    drop_null_labels,
    measure,
    sum_columns,
)
from salesmart.sources.tables import ParquetSource


def with_revenue_per_order(
    dimension: DataFrame, sales: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add orders, net revenue and revenue per order to every row of ``dimension``, joining sales on ``by``.

    Supports any grouping columns. Rows without sales get zero totals and a null revenue per order.
    """
    joined = dimension.join(
        aggregate_totals(drop_null_labels(sales, by), by), list(by), "left"
    )
    return joined.select(
        *dimension.columns, *map(measure, ["orders", "netrevenue", "revenue_per_order"])
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly activity and retention for customer cohorts defined by first purchase month.

    Sales are pre-aggregated by customer and month, so even the most active customer has only a few dozen rows.
    """
    with_month = drop_null_labels(sales, ["customer_id", "orderdate"]).withColumn(
        "month", month_start_date("orderdate")
    )
    activity = aggregate_totals(with_month, ["customer_id", "month"])
    with_cohort = activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = (month_number("month") - month_number("cohort")).alias("months_since")
    cohort_totals = with_cohort.groupBy("cohort", cohort_age).agg(
        F.count("*").alias("active_customers"), *sum_columns(["orders", "netrevenue"])
    )
    # Every member is active in the first month, so the maximum active count is the cohort size.
    with_size = cohort_totals.withColumn(
        "members", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return with_size.select(
        month_label("cohort").alias("cohort"),
        "months_since",
        "active_customers",
        measure("orders"),
        measure("netrevenue"),
        safe_divide(F.col("active_customers"), F.col("members")).alias("retention"),
    )


def run_revenue_per_order_by_customer(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Report net revenue per order for every customer over the dashboard's default date range."""
    source = ParquetSource(spark, source_dir)
    customers = source["customers"].select(
        "customer_id", F.col("company_name").alias("companyname"), "country"
    )
    sales = model.order_totals(source, selection=DEFAULT_SELECTION)
    return with_revenue_per_order(customers, sales, ["customer_id"])


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and sales by customer cohort and months since first purchase."""
    return cohort_retention(model.order_totals(ParquetSource(spark, source_dir)))
