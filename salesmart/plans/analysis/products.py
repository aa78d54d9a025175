"""Product reports on suppliers, revenue and stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.functions.revenue import gross_revenue, safe_divide
from salesmart.operators.filters import DEFAULT_SELECTION, Selection
from salesmart.operators.measures import (
    PERFORMANCE,
    aggregate_totals,
    drop_null_labels,
    measure,
    sum_columns,
)
from salesmart.operators.ordered import BlockWindow
from salesmart.sources.tables import ParquetSource, Source

_SUPPLIER_COLUMN_MAP = {
    "companyname": "suppliername",
    "contactname": "suppliercontact",
    "city": "suppliercity",
    "country": "suppliercountry",
}


def supplier_catalog(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Left join supplier details to the product dimension; unmatched products get nulls."""
    return products.join(
        suppliers.withColumnsRenamed(_SUPPLIER_COLUMN_MAP), "supplierid", "left"
    ).select(
        "productid",
        "productname",
        "categoryname",
        "unitprice",
        "unitsinstock",
        "unitsonorder",
        "supplierid",
        *_SUPPLIER_COLUMN_MAP.values(),
    )


def supplier_performance(source: Source, selection: Selection) -> DataFrame:
    """Compute each supplier's product count, stock and sales within ``selection``.

    An order with products from several suppliers counts once for each of them.
    """
    by_supplier = model.product_dim(source).groupBy("supplierid")
    stock = by_supplier.agg(
        F.count("*").alias("product_count"), F.sum("unitsinstock").alias("unitsinstock")
    )
    lines = drop_null_labels(
        model.order_lines(source, "supplierid", selection=selection), ["supplierid"]
    )
    suppliers = model.suppliers_dim(source).join(stock, "supplierid", "left")
    return suppliers.join(
        aggregate_totals(lines, ["supplierid"]), "supplierid", "left"
    ).select(
        "supplierid",
        "companyname",
        "country",
        *(F.zeroifnull(name).alias(name) for name in ("product_count", "unitsinstock")),
        *map(measure, PERFORMANCE),
    )


def stock_cover(source: Source, lookback_days: int = 90) -> DataFrame:
    """Compute days of cover per product from units in stock and on order, at the sales rate over ``lookback_days``."""
    is_recent = F.col("orderdate") > F.date_sub(
        model.last_order_date(source), lookback_days
    )
    lines = model.order_lines(source).withColumn(
        "units_sold", F.when(is_recent, F.col("quantity"))
    )
    sales = lines.groupBy("productid").agg(
        *sum_columns(["units_sold"]), F.max("orderdate").alias("last_ordered")
    )
    available = F.zeroifnull("unitsinstock").cast("long") + F.zeroifnull("unitsonorder")
    units_sold = F.zeroifnull("units_sold")
    return (
        model.product_dim(source)
        .join(sales, "productid", "left")
        .select(
            "productid",
            "productname",
            available.alias("available"),
            units_sold.alias("units_sold"),
            F.when(
                units_sold > 0, safe_divide(lookback_days * available, units_sold)
            ).alias("days_of_cover"),
            "last_ordered",
        )
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by the cumulative share of those ranked higher."""
    net = F.col("netrevenue")
    product_revenue = (
        lines.groupBy("productid").agg(*sum_columns(["netrevenue"])).filter(net > 0)
    )
    window = BlockWindow(by=[], order=["highest_first", "productid"])
    blocks = window.split(product_revenue.withColumn("highest_first", F.lit(0) - net))
    ranked = window.running_sums(blocks, {"position": F.lit(1), "so_far": net})
    total = F.col("total")
    preceding_sum = F.col("so_far") - net
    abc_class = (
        F.when(preceding_sum * 100 < total * a_percent, "A")
        .when(preceding_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("total", blocks.agg(F.sum(net)).scalar()).select(
        "productid",
        measure("netrevenue"),
        "position",
        safe_divide(F.col("so_far"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_realization(source: Source) -> DataFrame:
    """Compute the price waterfall per category and month: list value, price gap, discounts and net revenue.

    Lines with any null amount are excluded so that the waterfall steps reconcile.
    """
    lines = model.order_lines(source, "categoryname", "listprice")
    valid_lines = drop_null_labels(
        lines,
        [
            "categoryname",
            "orderdate",
            "listprice",
            "unitprice",
            "quantity",
            "discount_pct",
        ],
    )
    with_list_value = valid_lines.withColumn(
        "list_value", gross_revenue(F.col("listprice"), F.col("quantity"))
    )
    totals = with_list_value.groupBy(
        "categoryname", month_start_date("orderdate").alias("month")
    ).agg(*sum_columns(["list_value", "grossrevenue", "discountamount"]))
    list_value = F.col("list_value")
    gross = F.col("grossrevenue")
    net = gross - F.col("discountamount")
    return totals.select(
        "categoryname",
        month_label("month").alias("month"),
        list_value.cast("double"),
        (list_value - gross).cast("double").alias("price_gap"),
        measure("discountamount"),
        net.cast("double").alias("netrevenue"),
        safe_divide(net, list_value).alias("realization"),
    )


def run_product_supplier_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every product with its category and supplier."""
    source = ParquetSource(spark, source_dir)
    return supplier_catalog(model.product_dim(source), model.suppliers_dim(source))


def run_supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each supplier's stock, and its sales over the dashboard's default date range."""
    return supplier_performance(ParquetSource(spark, source_dir), DEFAULT_SELECTION)


def run_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product's stock with its last 90 days of sales to find shortages and slow-moving stock."""
    return stock_cover(ParquetSource(spark, source_dir))


def run_product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by net revenue and classify them as A, B or C by cumulative share."""
    return abc_classes(model.order_lines(ParquetSource(spark, source_dir)))


def run_price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report net revenue as a share of list value per category and month."""
    return price_realization(ParquetSource(spark, source_dir))
