"""Order line projections for tracing the lineage of individual analysis view columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import model
from salesmart.functions.dates import month_label
from salesmart.sources.tables import ParquetSource, Source


def select_order_lines(source: Source, *columns: str) -> DataFrame:
    """Select order ID, product ID and ``columns`` for every order line, joining only the required tables."""
    return model.order_lines(source, *columns).select("orderid", "productid", *columns)


def run_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the unit price, quantity and gross revenue of each order line."""
    return select_order_lines(
        ParquetSource(spark, source_dir), "unitprice", "quantity", "grossrevenue"
    )


def run_discount_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gross revenue, discount rate and discount amount of each order line."""
    return select_order_lines(
        ParquetSource(spark, source_dir),
        "grossrevenue",
        "discount_pct",
        "discountamount",
    )


def run_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gross revenue, discount amount and net revenue of each order line."""
    return select_order_lines(
        ParquetSource(spark, source_dir), "grossrevenue", "discountamount", "netrevenue"
    )


def run_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order date, shipped date and days to ship of each order line."""
    return select_order_lines(
        ParquetSource(spark, source_dir), "orderdate", "shippeddate", "daystoship"
    )


def run_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with the month label that the trend chart groups by."""
    return select_order_lines(ParquetSource(spark, source_dir), "orderdate").withColumn(
        "month", month_label("orderdate")
    )


def run_join_lines_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with the order date and the customer, employee and shipper join keys."""
    return select_order_lines(
        ParquetSource(spark, source_dir),
        "orderdate",
        "customer_id",
        "employee_id",
        "ship_via",
    )


def run_join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines enriched with customer attributes."""
    source = ParquetSource(spark, source_dir)
    return select_order_lines(
        source, "companyname", "contactname", "contacttitle", "city", "country"
    )


def run_join_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines enriched with employee attributes."""
    source = ParquetSource(spark, source_dir)
    return select_order_lines(
        source, "lastname", "employeename", "title", "hiredate", "employeecity"
    )


def run_join_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines enriched with the shipping company."""
    return select_order_lines(ParquetSource(spark, source_dir), "shippingcompany")


def run_order_details_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with all 26 columns of the analysis view, without materializing it."""
    return model.analysis_view(ParquetSource(spark, source_dir))
