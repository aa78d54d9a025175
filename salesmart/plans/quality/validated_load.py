"""Fact load that validates order lines and routes invalid ones to a quarantine table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.parallelism import map_concurrently
from salesmart.plans.migration.publish import write_star_table
from salesmart.schemas import FACT
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

QUARANTINE_TABLE = "order_details_quarantine"
ACCEPTED = "accepted"

_LINE_COLUMNS = ["orderid", "productid", "unitprice", "quantity", "discount_pct"]
_REQUIRED_COLUMNS = ["unitprice", "quantity", "discount_pct", "orderdate"]


def validation_outcome() -> Column:
    """Return the first validation rule that a line fails, or ``ACCEPTED``.

    Assumes the line has a matching order. Returns and unshipped orders are valid.
    """
    return (
        F.when(
            reduce(or_, (F.col(name).isNull() for name in _REQUIRED_COLUMNS)),
            "missing_value",
        )
        .when(F.col("unitprice") < 0, "negative_price")
        .when(~F.col("discount_pct").between(0, 1), "bad_discount")
        .when(F.col("shippeddate") < F.col("orderdate"), "shipped_before_ordered")
        .otherwise(ACCEPTED)
    )


def load_validated(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table with valid lines, and the quarantine table with rejected lines and their outcome.

    Rejected lines come from a second, narrow join, which is cheaper than caching the wide fact DataFrame.
    """
    orders_df = model.orders(source).withColumn("has_order", F.lit(True))
    outcome = F.when(F.col("has_order"), validation_outcome()).otherwise("no_order")
    validated_df = (
        model.priced_lines(source)
        .join(orders_df, "orderid", "left")
        .withColumn("outcome", outcome)
    )
    rejected_df = validated_df.filter(F.col("outcome") != ACCEPTED).select(
        *_LINE_COLUMNS, "outcome"
    )
    writes = [
        lambda: warehouse.replace_table(QUARANTINE_TABLE, rejected_df),
        lambda: write_star_table(
            warehouse, FACT, model.fact(source).filter(validation_outcome() == ACCEPTED)
        ),
    ]
    map_concurrently(warehouse.spark, lambda write: write(), writes)
    return read_validation_outcomes(warehouse)


def read_validation_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every line in the fact and quarantine tables with its validation outcome."""
    accepted_df = warehouse.read(FACT.name).select(
        *_LINE_COLUMNS, F.lit(ACCEPTED).alias("outcome")
    )
    return accepted_df.unionByName(warehouse.read(QUARANTINE_TABLE))


def run_validated_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid lines into the fact table, quarantine the rest, and return every line with its outcome."""
    return load_validated(ParquetSource(spark, source_dir), Warehouse.in_scratch(spark))
