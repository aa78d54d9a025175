"""Audit rows dropped by the model's joins or excluded from charts because of null labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.columns import union_by_name
from salesmart.operators.filters import DEFAULT_SELECTION
from salesmart.sources.tables import ParquetSource, Source

# Label columns that must be non-null for an order line to appear in each dashboard report.
REPORT_LABELS = {
    "geo": ("country", "city"),
    "shipper": ("shippingcompany",),
    "category": ("categoryname",),
    "product": ("productname",),
    "title": ("title",),
    "employee": ("employeename",),
}


def _with_key_found_flag(
    df: DataFrame, join_key: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``<join_key>_found`` flag, which is null where the key has no match in ``lookup_df``."""
    keys = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(join_key),
        F.lit(True).alias(f"{join_key}_found"),
    )
    return df.join(keys, join_key, how)


def _is_unmatched(join_key: str) -> Column:
    return F.col(f"{join_key}_found").isNull()


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's checked and failed row count aggregates, returning one row per check."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(checked_count).alias("checked_rows"),
            F.zeroifnull(failed_count).alias("failed_rows"),
        )
        for name, (checked_count, failed_count) in checks.items()
    ]
    return df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def _check_duplicates(details: DataFrame) -> DataFrame:
    distinct_lines = details.groupBy(details.columns).agg(F.count("*").alias("lines"))
    key_counts = distinct_lines.groupBy("order_id", "product_id").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("versions")
    )
    total_lines = F.sum("lines")
    return _aggregate_checks(
        key_counts,
        {
            "repeated_line": (total_lines, total_lines - F.sum("versions")),
            "repeated_order_product": (total_lines, total_lines - F.count("*")),
        },
    )


def _check_orders(source: Source) -> DataFrame:
    headers = source["order_headers"].withColumn("has_header", F.lit(True))
    for join_key, table in {
        "customer_id": "customers",
        "employee_id": "employees",
        "ship_via": "shippers",
    }.items():
        headers = _with_key_found_flag(headers, join_key, source[table])
    line_counts = (
        source["order_details"].groupBy("order_id").agg(F.count("*").alias("lines"))
    )
    failure_conditions = {
        "order_without_lines": F.col("lines").isNull(),
        "order_without_customer": _is_unmatched("customer_id"),
        "order_without_employee": _is_unmatched("employee_id"),
        "order_without_shipper": _is_unmatched("ship_via"),
        "shipped_before_ordered": F.col("shipped_date") < F.col("order_date"),
    }
    has_header = F.col("has_header")
    checks = {
        name: (F.count(has_header), F.count_if(has_header & condition))
        for name, condition in failure_conditions.items()
    }
    checks["line_without_order"] = (
        F.sum("lines"),
        F.sum(F.when(has_header.isNull(), F.col("lines"))),
    )
    return _aggregate_checks(headers.join(line_counts, "order_id", "full"), checks)


def _check_products(source: Source) -> DataFrame:
    products = source["products"].withColumn("listed", F.lit(True))
    for join_key, table in {
        "category_id": "categories",
        "supplier_id": "suppliers",
    }.items():
        products = _with_key_found_flag(products, join_key, source[table])
    line_counts = (
        source["order_details"].groupBy("product_id").agg(F.count("*").alias("lines"))
    )
    has_product = F.col("listed")
    return _aggregate_checks(
        products.join(line_counts, "product_id", "full"),
        {
            "line_without_product": (
                F.sum("lines"),
                F.sum(F.when(has_product.isNull(), F.col("lines"))),
            ),
            "product_without_category": (
                F.count(has_product),
                F.count_if(has_product & _is_unmatched("category_id")),
            ),
            "product_without_supplier": (
                F.count(has_product),
                F.count_if(has_product & _is_unmatched("supplier_id")),
            ),
        },
    )


def audit_integrity(source: Source) -> DataFrame:
    """Count the source rows that the model's joins would drop, pad with nulls or double-count.

    Lines are pre-aggregated by order and by product before any join.
    """
    return union_by_name(
        [
            _check_duplicates(source["order_details"]),
            _check_orders(source),
            _check_products(source),
        ]
    )


def find_coverage_gaps(lines: DataFrame) -> DataFrame:
    """Summarize the lines each report drops for null labels, to explain why charts differ from the grand total."""
    gap_conditions = {
        report: reduce(or_, (F.col(label).isNull() for label in labels))
        for report, labels in REPORT_LABELS.items()
    }
    # Only lines with a null label keep their order id, so partial aggregation combines the rest before the shuffle.
    gaps = lines.groupBy(
        F.when(reduce(or_, gap_conditions.values()), F.col("orderid")).alias("orderid"),
    ).agg(
        F.sum("netrevenue").alias("netrevenue"),
        *(
            F.count_if(has_gap).alias(f"{report}_lines")
            for report, has_gap in gap_conditions.items()
        ),
        *(
            F.sum(F.when(has_gap, F.col("netrevenue"))).alias(f"{report}_net")
            for report, has_gap in gap_conditions.items()
        ),
    )

    def summarize_report(report: str) -> Column:
        dropped_revenue = F.zeroifnull(F.sum(f"{report}_net"))
        return F.struct(
            F.lit(report).alias("report"),
            F.zeroifnull(F.sum(f"{report}_lines")).alias("dropped_lines"),
            F.count_if(F.col(f"{report}_lines") > 0).alias("affected_orders"),
            dropped_revenue.cast("double").alias("dropped_netrevenue"),
            (F.zeroifnull(F.sum("netrevenue")) - dropped_revenue)
            .cast("double")
            .alias("shown_netrevenue"),
        )

    return gaps.agg(
        F.array(*map(summarize_report, REPORT_LABELS)).alias("reports")
    ).select(F.inline("reports"))


def run_source_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned, duplicate and inconsistent source rows across eleven checks."""
    return audit_integrity(ParquetSource(spark, source_dir))


def run_report_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the lines and revenue that each chart drops in the dashboard's default date range."""
    labels = [label for labels in REPORT_LABELS.values() for label in labels]
    source = ParquetSource(spark, source_dir)
    return find_coverage_gaps(
        model.order_lines(source, *labels, selection=DEFAULT_SELECTION)
    )
