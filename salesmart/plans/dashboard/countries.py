"""Per-country KPIs and display labels for the revenue map's tooltips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import format_fixed
from salesmart.operators.measures import KPIS, SUMS, summarize
from salesmart.operators.ranking import order_by_measure
from salesmart.plans.dashboard.cards import with_card_labels
from salesmart.plans.dashboard.charts import load_default_sales, revenue_per_order


def _summarize_by_country(
    spark: SparkSession, source_dir: str, *measures: str
) -> DataFrame:
    return summarize(
        load_default_sales(spark, source_dir, "country"), ["country"], measures
    )


def run_country_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum quantity, gross revenue, discounts and net revenue per country."""
    return _summarize_by_country(spark, source_dir, *SUMS)


def run_country_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct orders per country."""
    return _summarize_by_country(spark, source_dir, "orders")


def run_country_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average days to ship per country."""
    return _summarize_by_country(spark, source_dir, "avg_days")


def run_country_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return countries sorted by net revenue, highest first."""
    return _summarize_by_country(spark, source_dir, "netrevenue").orderBy(
        order_by_measure("netrevenue", "country")
    )


def run_country_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue per order for each country, both unrounded and rounded to a whole number."""
    return revenue_per_order(
        load_default_sales(spark, source_dir, "country"), "country"
    )


def run_country_card_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each country's totals as compact card labels, such as 774.4K."""
    cards = with_card_labels(_summarize_by_country(spark, source_dir, *KPIS))
    return cards.select(
        "country", "gross_label", "discount_label", "net_label", "quantity_label"
    )


def run_country_report_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each country's order count, net revenue and days to ship as unabbreviated labels."""
    cards = with_card_labels(_summarize_by_country(spark, source_dir, *KPIS))
    net_label = format_fixed(F.col("netrevenue"), 2, grouped=True)
    return cards.select(
        "country", "orders_label", net_label.alias("net_label"), "days_label"
    )
