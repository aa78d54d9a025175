"""Verify a loaded fact table against published figures, its source, or another copy."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.operators.filters import Selection
from salesmart.operators.measures import (
    REVENUES,
    aggregate_totals,
    drop_null_labels,
    measure,
)
from salesmart.operators.reconcile import Figure, check_figures, reconcile
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import FACT
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.tables import ParquetSource, Source, replacing
from salesmart.sources.warehouse import Warehouse

# Date window and rounded KPI values of the legacy report that the dashboard replaces.
PUBLISHED_WINDOW = Selection(start=date(1996, 11, 10), end=date(1997, 12, 27))
PUBLISHED_FIGURES = {
    "grossrevenue": Figure(Decimal("774400"), Decimal("50")),
    "discountamount": Figure(Decimal("51700"), Decimal("50")),
    "netrevenue": Figure(Decimal("722600"), Decimal("50")),
    "orders": Figure(Decimal("474"), Decimal("0")),
    "quantity": Figure(Decimal("30300"), Decimal("50")),
    "avg_days": Figure(Decimal("8.39"), Decimal("0.005")),
}

_LINE_KEY = ["orderid", "productid"]
_LINE_COLUMNS = {*_LINE_KEY, "unitprice", "quantity", "discount_pct", *REVENUES}
# Order-level fact columns, denormalized onto each line.
_ORDER_COLUMNS = [name for name in FACT.columns if name not in _LINE_COLUMNS]


def compute_control_totals(sales_df: DataFrame) -> DataFrame:
    """Compute the six KPIs used to verify a load. Sums stay null for empty input, so it is not mistaken for zero."""
    revenue_columns = (F.col(name).cast("double") for name in REVENUES)
    return aggregate_totals(sales_df).select(
        measure("orders"), "quantity", *revenue_columns, measure("avg_days")
    )


def verify_kpis(
    warehouse: Warehouse, window: Selection, expected_figures: Mapping[str, Figure]
) -> DataFrame:
    """Aggregate the stored fact table within ``window`` and compare each KPI with its expected value."""
    return check_figures(
        aggregate_totals(window.apply(StoredFact(warehouse).read())), expected_figures
    )


def reconcile_by_month(source_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compare the six KPIs of two sets of lines or order totals month by month, to locate drift."""

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return aggregate_totals(
            drop_null_labels(df, ["orderdate"]).withColumn(
                "month", month_start_date("orderdate")
            ),
            ["month"],
        )

    report_df = reconcile(
        aggregate_by_month(source_df), aggregate_by_month(loaded_df), by=["month"]
    )
    return report_df.withColumn("month", month_label("month"))


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per order and product that differs between two fact tables, listing the changed columns.

    Compares line counts and order-level columns, which are identical for all lines of an order within
    each table.
    """
    line_count_dfs = (
        df.groupBy(*_LINE_KEY, *_ORDER_COLUMNS).agg(F.count("*").alias("lines"))
        for df in (old_df, new_df)
    )
    return _diff_aggregated_lines(*line_count_dfs)


def diff_pending_fact_changes(source: Source) -> DataFrame:
    """Diff the fact table before and after applying the order change feed, as :func:`diff_facts` would.

    Neither version is built in full: orders absent from the feed are unchanged, and the rest have the same
    lines in both.
    """
    changed_ids_df = source["order_changes"].select("order_id").distinct()
    baseline = replacing(
        source,
        order_headers=source["order_headers"].join(
            changed_ids_df, "order_id", "left_semi"
        ),
        order_details=model.lines_for_orders(source, changed_ids_df),
    )
    counts_df = (
        model.priced_lines(baseline).groupBy(_LINE_KEY).agg(F.count("*").alias("lines"))
    )
    versions = (baseline, model.with_order_changes_applied(baseline))
    return _diff_aggregated_lines(
        *(
            counts_df.join(model.orders(version, *_ORDER_COLUMNS), "orderid")
            for version in versions
        )
    )


def _diff_aggregated_lines(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def alias_columns(df: DataFrame, side: str) -> DataFrame:
        order_struct = F.struct(*_ORDER_COLUMNS).alias(side)
        return df.select(
            *_LINE_KEY, F.col("lines").alias(f"{side}_lines"), order_struct
        )

    joined_df = (
        alias_columns(old_df, "old")
        .join(alias_columns(new_df, "new"), _LINE_KEY, "full")
        .fillna(0, ["old_lines", "new_lines"])
    )
    old_lines = F.col("old_lines")
    new_lines = F.col("new_lines")
    changed_columns = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in _ORDER_COLUMNS
    )
    change_type = (
        F.when(old_lines == 0, "added")
        .when(new_lines == 0, "removed")
        .otherwise("changed")
    )
    return joined_df.filter(
        (old_lines != new_lines) | ~F.col("old").eqNullSafe(F.col("new"))
    ).select(
        *_LINE_KEY,
        change_type.alias("difference"),
        old_lines,
        new_lines,
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def run_kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the six control totals over all order lines."""
    return compute_control_totals(model.order_totals(ParquetSource(spark, source_dir)))


def run_kpi_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the six control totals within the published report's date window."""
    return compute_control_totals(
        model.order_totals(ParquetSource(spark, source_dir), selection=PUBLISHED_WINDOW)
    )


def run_verify_published_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table and compare its KPIs with the figures published in the legacy report."""
    return verify_kpis(
        publish_to_scratch(spark, source_dir, FACT), PUBLISHED_WINDOW, PUBLISHED_FIGURES
    )


def run_reconcile_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the six loaded KPIs against the source with pending order changes applied."""
    source = ParquetSource(spark, source_dir)
    updated_source = model.with_order_changes_applied(source)
    return reconcile(
        aggregate_totals(model.order_totals(updated_source)),
        aggregate_totals(model.order_totals(source)),
    )


def run_reconcile_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the months in which pending order changes cause drift between the source and the loaded data."""
    source = ParquetSource(spark, source_dir)
    updated_source = model.with_order_changes_applied(source)
    return reconcile_by_month(
        model.order_totals(updated_source), model.order_totals(source)
    )


def run_fact_row_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order lines that pending order changes add, remove or update."""
    return diff_pending_fact_changes(ParquetSource(spark, source_dir))
