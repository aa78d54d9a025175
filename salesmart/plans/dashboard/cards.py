"""The six KPI cards and their monthly sparklines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.labels import format_compact, format_fixed
from salesmart.operators.filters import DEFAULT_SELECTION, Selection
from salesmart.operators.measures import KPIS, summarize, summarize_monthly
from salesmart.sources.tables import ParquetSource

# A selection that filters on the top level of every slicer.
SLICED_SELECTION = replace(
    DEFAULT_SELECTION,
    category="Pantry Staples",
    country="Veldoria",
    title="Field Seller",
)


def with_card_labels(kpis: DataFrame) -> DataFrame:
    """Add a formatted display label for each of the six KPI cards."""
    return kpis.withColumns(
        {
            "gross_label": format_compact(F.col("grossrevenue")),
            "discount_label": format_compact(F.col("discountamount")),
            "net_label": format_compact(F.col("netrevenue")),
            "quantity_label": format_compact(F.col("quantity")),
            "orders_label": format_fixed(F.col("orders"), 0, grouped=True),
            "days_label": format_fixed(F.col("avg_days"), 2),
        }
    )


def run_kpi_cards(
    spark: SparkSession, source_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the six KPIs as numeric values and formatted card labels."""
    return with_card_labels(
        summarize(model.sales(ParquetSource(spark, source_dir), selection=selection))
    )


def run_kpi_cards_sliced(
    spark: SparkSession, source_dir: str, selection: Selection = SLICED_SELECTION
) -> DataFrame:
    """Return the six KPIs and order line counts, filtered by category, country, title and date range."""
    sales = model.sales(ParquetSource(spark, source_dir), selection=selection)
    return summarize(sales, measures=["lines", "shipped_lines", *KPIS])


def run_kpi_sparklines(
    spark: SparkSession, source_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the monthly time series for each of the six KPI cards."""
    return summarize_monthly(
        model.sales(ParquetSource(spark, source_dir), selection=selection)
    )
