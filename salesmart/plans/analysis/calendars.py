"""Role-playing date dimension for the model's three dates: order date, shipped date and employee hire date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.operators.measures import (
    TOTALS,
    aggregate_totals,
    drop_null_labels,
    measure,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

DATE_TABLE = "date_dim"
DATE_ROLES = {"order": "orderdate", "shipped": "shippeddate", "hire": "hiredate"}

_ROLE_MEASURES = ["orders", "quantity", "netrevenue"]


def _explode_date_roles(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot the date columns into ``date_role`` and ``day``, dropping null dates."""
    renamed = df.withColumnsRenamed(
        {column: role for role, column in DATE_ROLES.items()}
    )
    return drop_null_labels(
        renamed.unpivot(id_cols, list(DATE_ROLES), "date_role", "day"), ["day"]
    )


def _build_date_spine(role_dates: DataFrame, grain: str) -> DataFrame:
    """Generate dates at ``grain`` (day or month) for each role, covering full years from its first date to its last."""
    year_ranges = role_dates.groupBy("date_role").agg(
        F.sequence(F.year(F.min("day")), F.year(F.max("day"))).alias("years")
    )
    years = year_ranges.select("date_role", F.explode("years").alias("year"))
    start = F.make_date("year", F.lit(1), F.lit(1))
    end = F.make_date("year", F.lit(12), F.lit(31))
    return years.select(
        "date_role",
        F.explode(F.sequence(start, end, F.expr(f"INTERVAL 1 {grain}"))).alias("day"),
    )


def date_dimension(sales: DataFrame) -> DataFrame:
    """Build a continuous daily calendar for each role that has a date in ``sales``."""
    return _build_date_spine(_explode_date_roles(sales, []), "day").select(
        "date_role",
        F.col("day").alias("calendar_date"),
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
    )


def publish_date_dimension(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the date dimension table and return the stored result."""
    return warehouse.replace_table(
        DATE_TABLE, date_dimension(model.order_totals(source, "hiredate"))
    )


def measures_by_date_role(order_totals: DataFrame) -> DataFrame:
    """Aggregate orders, quantity and net revenue by date role and month, zero-filling months without sales."""
    group_cols = ["date_role", "day"]
    by_month = _explode_date_roles(order_totals, list(TOTALS)).withColumn(
        "day", month_start_date("day")
    )
    monthly = materialize(
        aggregate_totals(by_month, group_cols).select(*group_cols, *_ROLE_MEASURES),
        "role_months",
    )
    gap_filled = _build_date_spine(monthly, "month").join(monthly, group_cols, "left")
    return gap_filled.select(
        "date_role", month_label("day").alias("month"), *map(measure, _ROLE_MEASURES)
    )


def run_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the date dimension for order date, shipped date and hire date."""
    return publish_date_dimension(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    )


def run_measures_by_date_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly sales for each of the three date roles."""
    return measures_by_date_role(
        model.order_totals(ParquetSource(spark, source_dir), "hiredate")
    )
