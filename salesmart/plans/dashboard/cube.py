"""A serving table with the six KPIs precomputed for every combination of slicer values and month."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_start_date
from salesmart.operators.measures import KPIS, aggregate_totals, aggregates_for, measure
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

CUBE_TABLE = "slicer_cube"

_ORDER_DIMENSIONS = ["country", "title", "month"]
_DIMENSIONS = ["categoryname", *_ORDER_DIMENSIONS]


def slicer_cube(lines: DataFrame) -> DataFrame:
    """Build a KPI cube over category, country, title and month, where a null dimension means all values.

    An order may span categories, but has one country, title and month. Each line is therefore aggregated at
    most twice, with and without its category, and the other three dimensions are cubed from those totals.
    """
    category_key = F.explode(F.array_distinct(F.array("categoryname", F.lit(None))))
    exploded = lines.withColumn("month", month_start_date("orderdate")).withColumn(
        "categoryname", category_key
    )
    totals = aggregate_totals(exploded, _DIMENSIONS)

    grouping_sets = [
        ["categoryname", *dimensions]
        for size in range(len(_ORDER_DIMENSIONS) + 1)
        for dimensions in combinations(_ORDER_DIMENSIONS, size)
    ]
    # Distinguish subtotal nulls from nulls in the data, which cannot be selected in a slicer.
    is_selectable = reduce(
        and_,
        (
            (F.grouping(name) == 1) | F.col(name).isNotNull()
            for name in _ORDER_DIMENSIONS
        ),
    )
    cube = totals.groupingSets(grouping_sets, *_DIMENSIONS).agg(
        is_selectable.alias("selectable"), *aggregates_for(totals)
    )
    selectable_rows = cube.filter("selectable").withColumn(
        "month", month_label("month")
    )
    return selectable_rows.select(*_DIMENSIONS, *map(measure, KPIS))


def publish_cube(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the serving table and return a DataFrame that reads from it."""
    lines = model.order_lines(source, "categoryname", "country", "title")
    return warehouse.replace_table(CUBE_TABLE, slicer_cube(lines))


def run_slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute and store the KPIs for every combination of category, country, title and month."""
    return publish_cube(ParquetSource(spark, source_dir), Warehouse.in_scratch(spark))
