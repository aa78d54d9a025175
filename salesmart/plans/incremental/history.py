"""Product history (SCD Type 2) and point-in-time list prices, which are lost when the dimension is overwritten.

Changes can be heavily skewed toward a best-selling product, so both jobs use :mod:`salesmart.operators.ordered`
to avoid processing a product's entire timeline in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.changes import DELETE, INSERT
from salesmart.operators.columns import union_by_name
from salesmart.operators.joins import join_grouped
from salesmart.operators.ordered import BlockWindow, as_of
from salesmart.operators.ranking import first_per_group
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source, replacing
from salesmart.sources.warehouse import Warehouse

HISTORY_TABLE = "product_history"
TRACKED_COLUMNS = ["productname", "categoryid", "unitprice"]


def _deduplicate_product_changes(source: Source) -> DataFrame:
    """Keep the change with the highest id per product and timestamp, using the model's column names."""
    changes = first_per_group(
        source["product_changes"], ["product_id", "changed_at"], [F.desc("change_id")]
    )
    renamed = model.products(replacing(source, products=changes))
    return renamed.withColumn("listed", F.col("change_op") != DELETE)


def product_history(source: Source) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, category and list price, with validity periods.

    Events that leave the product's state unchanged from the previous event are ignored.
    Each state change closes the current version and, unless it is a delete, opens a new one.
    """
    events = union_by_name(
        [
            model.products(source).withColumn("listed", F.lit(True)),
            _deduplicate_product_changes(source),
        ]
    )
    state = F.struct(
        "listed",
        *(F.when(F.col("listed"), F.col(name)).alias(name) for name in TRACKED_COLUMNS),
    )
    window = BlockWindow(by=["productid"], order=["valid_from"])
    timeline = window.split(
        events.select(
            "productid", F.col("changed_at").alias("valid_from"), state.alias("state")
        )
    )
    with_previous_state = window.previous(timeline, "state", "state_before")
    state_changes = with_previous_state.filter(
        ~F.col("state").eqNullSafe(F.col("state_before"))
    )
    versioned = window.running_sums(
        state_changes, {"version": F.col("state.listed").cast("int")}
    )
    periods = window.following(versioned, "valid_from", "valid_to")
    return periods.filter("state.listed").select(
        "productid",
        F.col("version").cast("int"),
        *(f"state.{name}" for name in TRACKED_COLUMNS),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def publish_history(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the history table and return the stored result."""
    return warehouse.replace_table(HISTORY_TABLE, product_history(source))


def get_list_price_at_entry(source: Source) -> DataFrame:
    """Return the lines of orders inserted through the change feed, with the list price as of order entry."""
    inserts = source["order_changes"].filter(F.col("change_op") == INSERT)
    entry_times = inserts.groupBy(F.col("order_id").alias("orderid")).agg(
        F.min("changed_at").alias("entered_at")
    )
    all_lines = model.priced_lines(source).select(
        "orderid", "productid", "unitprice", "quantity"
    )
    lines = materialize(
        join_grouped(all_lines, entry_times, ["orderid"]), "entered_lines"
    )

    # Wrap the price in a struct to distinguish a null price or a delete from no match in the as-of join.
    price_changes = _deduplicate_product_changes(source).select(
        "productid",
        F.col("changed_at").alias("entered_at"),
        F.struct(F.when(F.col("listed"), F.col("unitprice")).alias("price")).alias(
            "latest"
        ),
    )
    initial_prices = model.products(source).select(
        "productid", F.col("unitprice").alias("opening_price")
    )
    joined = as_of(lines, price_changes, "productid", "entered_at", "latest").join(
        initial_prices, "productid", "left"
    )
    list_price = F.when(F.col("latest").isNull(), F.col("opening_price")).otherwise(
        F.col("latest.price")
    )
    return joined.select(
        "orderid",
        "productid",
        "entered_at",
        "unitprice",
        "quantity",
        list_price.alias("listprice"),
        (list_price - F.col("unitprice")).alias("price_gap"),
    )


def run_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the version history of each product's name, category and list price."""
    return publish_history(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    )


def run_list_price_at_order_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each new order line's unit price with the list price as of order entry."""
    return get_list_price_at_entry(ParquetSource(spark, source_dir))
