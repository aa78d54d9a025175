"""Write the star schema to a warehouse and publish the reporting views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.columns import union_by_name
from salesmart.operators.parallelism import map_concurrently
from salesmart.plans.quality.profile import profile_tables
from salesmart.schemas import (
    ANALYSIS_VIEW,
    FACT,
    LINES_VIEW,
    MONTH_PARTITION,
    PRODUCT_DIM,
    STAR_TABLES,
    SUPPLIERS_DIM,
    VIEW_COLUMNS,
    VIEW_PRODUCT_COLUMNS,
    StarTable,
)
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse, base_tables

DIMENSION_VIEWS = {PRODUCT_DIM: "v_product", SUPPLIERS_DIM: "v_suppliers"}


def write_star_table(
    warehouse: Warehouse, table: StarTable, df: DataFrame
) -> DataFrame:
    """Overwrite a star schema table with ``df`` and read it back.

    The fact table is partitioned by order month because reports filter by month and corrections overwrite by month.
    """
    if table != FACT:
        return warehouse.replace_table(table.name, df)
    StoredFact(warehouse).replace(df)
    return warehouse.read(FACT.name).drop(MONTH_PARTITION)


def publish_views(
    warehouse: Warehouse, tables: Sequence[StarTable] = STAR_TABLES
) -> None:
    """Create or replace the views over the stored ``tables``.

    The analysis view joins the fact table to the product dimension and exposes the month partition column so
    that date filters can prune partitions. Products are grouped by their already unique id to prove uniqueness
    to the optimizer, which then eliminates the join from reports that use no product columns. They are then
    rebalanced, because Spark cannot split a hot product's skewed partition across tasks while the join reuses
    the aggregation's shuffle.
    """
    if FACT in tables and PRODUCT_DIM in tables:
        agg_exprs = ", ".join(f"max({name}) AS {name}" for name in VIEW_PRODUCT_COLUMNS)
        product_table = warehouse.qualified(PRODUCT_DIM.name)
        products_sql = f"SELECT /*+ REBALANCE */ productid, {agg_exprs} FROM {product_table} GROUP BY productid"
        warehouse.replace_view(
            ANALYSIS_VIEW,
            f"SELECT {', '.join(VIEW_COLUMNS)}, {MONTH_PARTITION} FROM {warehouse.qualified(LINES_VIEW)} "
            f"LEFT JOIN ({products_sql}) USING (productid)",
        )
    for table, view in DIMENSION_VIEWS.items():
        if table in tables:
            warehouse.replace_view(
                view, f"SELECT * FROM {warehouse.qualified(table.name)}"
            )


def publish(
    source: Source, warehouse: Warehouse, tables: Sequence[StarTable] = STAR_TABLES
) -> Warehouse:
    """Build ``tables`` directly from the source, without CSV staging, and publish their views."""
    map_concurrently(
        warehouse.spark,
        lambda table: write_star_table(
            warehouse, table, model.star_table(source, table)
        ),
        tables,
    )
    publish_views(warehouse, tables)
    return warehouse


def publish_to_scratch(
    spark: SparkSession, source_dir: str, *tables: StarTable
) -> Warehouse:
    """Create a scratch warehouse containing ``tables`` and their views."""
    return publish(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark), tables
    )


def run_order_details_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line fact table and read it back."""
    return (
        publish_to_scratch(spark, source_dir, FACT).read(FACT.name).select(FACT.columns)
    )


def run_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension and return the rows of its view."""
    return publish_to_scratch(spark, source_dir, PRODUCT_DIM).read(
        DIMENSION_VIEWS[PRODUCT_DIM]
    )


def run_suppliers_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the supplier dimension and return the rows of its view."""
    return publish_to_scratch(spark, source_dir, SUPPLIERS_DIM).read(
        DIMENSION_VIEWS[SUPPLIERS_DIM]
    )


def run_dimension_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both dimension views and return their row counts."""
    warehouse = publish_to_scratch(spark, source_dir, *DIMENSION_VIEWS)
    return union_by_name(
        warehouse.read(view).agg(
            F.lit(view).alias("view_name"), F.count("*").alias("row_count")
        )
        for view in DIMENSION_VIEWS.values()
    )


def run_create_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the analysis view and return its rows."""
    return (
        publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM)
        .read(ANALYSIS_VIEW)
        .select(VIEW_COLUMNS)
    )


def run_sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all three star schema tables and return their row counts."""
    return profile_tables(
        base_tables(
            spark, publish_to_scratch(spark, source_dir, *STAR_TABLES).namespace
        )
    )


def run_scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the stored product table using only its namespace, as a client would."""
    namespace = publish_to_scratch(spark, source_dir, PRODUCT_DIM).namespace
    return Warehouse(spark, namespace).read(PRODUCT_DIM.name)
