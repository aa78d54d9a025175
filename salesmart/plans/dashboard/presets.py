"""Dashboard results for every saved filter preset, computed in a single pass over the order lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.filters import ALL
from salesmart.operators.measures import (
    KPIS,
    aggregate_totals,
    drop_null_labels,
    measure,
)
from salesmart.plans.dashboard import charts
from salesmart.sources.tables import ParquetSource

# Maps each preset column to the order line column it filters, most selective first.
PRESET_FILTERS = {
    "product_name": "productname",
    "city": "city",
    "employee_name": "employeename",
    "category_name": "categoryname",
    "country": "country",
    "title": "title",
}


def _build_filter_join_keys(values: list[Column]) -> list[Column]:
    """Build a hashed join key for each non-null value, followed by a fallback key for unfiltered presets."""
    keys = [
        F.when(value.isNotNull(), F.xxhash64(F.lit(index), value))
        for index, value in enumerate(values)
    ]
    return [*keys, F.lit(0).cast("long")]


def match_presets(lines: DataFrame, presets: DataFrame) -> DataFrame:
    """Return one row per order line and matching preset, tagged with ``preset_id``.

    To avoid a cross join, each preset is keyed on its most selective filter. Each line is exploded into join
    keys for its six filter columns plus the fallback key, and the full predicate runs only on the joined pairs.
    """
    filters = presets.select(
        "preset_id",
        "start_date",
        "end_date",
        *(
            F.nullif(name, F.lit(ALL)).alias(f"wanted_{column}")
            for name, column in PRESET_FILTERS.items()
        ),
    )
    filter_values = [F.col(f"wanted_{column}") for column in PRESET_FILTERS.values()]
    line_values = [F.col(column) for column in PRESET_FILTERS.values()]

    keyed_presets = filters.withColumn(
        "anchor", F.coalesce(*_build_filter_join_keys(filter_values))
    )
    keyed_lines = lines.withColumn(
        "anchor",
        F.explode(F.array_distinct(F.array(*_build_filter_join_keys(line_values)))),
    )
    start = F.col("start_date")
    end = F.col("end_date")
    in_range = start.isNull() | end.isNull() | F.col("orderdate").between(start, end)
    matches_filters = reduce(
        and_,
        (
            expected.isNull() | (expected == actual)
            for expected, actual in zip(filter_values, line_values)
        ),
    )
    return (
        keyed_lines.join(keyed_presets, "anchor")
        .filter(in_range & matches_filters)
        .select("preset_id", *lines.columns)
    )


def preset_orders(matched_lines: DataFrame, label: str) -> DataFrame:
    """Count distinct ``orders`` per preset and ``label`` in the output of :func:`match_presets`.

    An order's preset IDs are packed into bitmaps, 64 per word, to avoid storing and shuffling it once per preset.
    """
    grouped = drop_null_labels(matched_lines, [label, "orderid"]).groupBy(
        label, "orderid", F.shiftright("preset_id", 6).alias("word")
    )
    bitmaps = grouped.agg(
        F.bit_or(F.expr("shiftleft(1L, int(coalesce(preset_id, 0) & 63))")).alias(
            "bits"
        )
    )
    bitmap_counts = bitmaps.groupBy(label, "word", "bits").count()
    set_bits = bitmap_counts.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter(F.getbit("bits", "bit") == 1)
    preset_id = (F.shiftleft("word", 6) + F.col("bit")).alias("preset_id")
    return set_bits.groupBy(preset_id, label).agg(F.sum("count").alias("orders"))


def compute_preset_kpis(lines: DataFrame, presets: DataFrame) -> DataFrame:
    """Compute the six KPIs for every preset, including presets with no matching lines."""
    totals = aggregate_totals(match_presets(lines, presets), ["preset_id"])
    return presets.join(totals, "preset_id", "left").select(
        "preset_id", *map(measure, KPIS)
    )


def compute_preset_trends(lines: DataFrame, presets: DataFrame) -> DataFrame:
    """Compute monthly order count and gross revenue per preset."""
    return charts.monthly_trend(match_presets(lines, presets), by=["preset_id"])


def compute_preset_rankings(lines: DataFrame, presets: DataFrame) -> DataFrame:
    """Compute the top and bottom products by order count per preset."""
    return charts.rank_top_and_bottom(
        match_presets(lines, presets), "productname", by=["preset_id"]
    )


def _load_lines_and_presets(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = ParquetSource(spark, source_dir)
    return model.order_lines(source, *PRESET_FILTERS.values()), source["filter_presets"]


def run_preset_kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the six KPIs for every filter preset."""
    return compute_preset_kpis(*_load_lines_and_presets(spark, source_dir))


def run_preset_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the monthly trend chart for every filter preset."""
    return compute_preset_trends(*_load_lines_and_presets(spark, source_dir))


def run_preset_top_bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the top and bottom five products for every filter preset."""
    return compute_preset_rankings(*_load_lines_and_presets(spark, source_dir))
