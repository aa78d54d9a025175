"""Frequent itemset mining for products that are often ordered together.

Itemsets are extended one product at a time, and only if they are already frequent. MLlib's FP-growth is not used
because its trees are recursive: a single order with several hundred frequent products overflows the stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import union_by_name
from salesmart.operators.measures import sum_columns
from salesmart.sources.scratch import ScratchTable, materialize
from salesmart.sources.tables import ParquetSource


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each ``product_ids`` itemset with each product in its basket suffix, ``rest``."""
    exploded = prefixes.select("*", F.posexplode("rest").alias("index", "product"))
    return exploded.withColumn(
        "product_ids", F.concat_ws(",", "product_ids", "product")
    )


def _trim_basket_suffixes(candidates: DataFrame) -> DataFrame:
    """Trim each basket suffix to the products after the itemset's last one, so no itemset is generated twice."""
    suffix_length = F.size("rest") - F.col("index") - 1
    suffix = F.slice("rest", F.col("index") + 2, suffix_length)
    return candidates.filter(suffix_length > 0).select(
        "product_ids", suffix.alias("rest"), "orders"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Mine the sorted ``baskets`` for all itemsets of two or more products found in at least ``min_orders`` orders."""
    prefixes = _trim_basket_suffixes(
        _extend_itemsets(baskets.withColumn("product_ids", F.lit(None).cast("string")))
    )
    itemsets_by_level, scratch_table = [], None
    while not itemsets_by_level or not prefixes.isEmpty():
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("product_ids").agg(*sum_columns(["orders"]))
        itemsets_by_level.append(
            materialize(
                support_counts.filter(F.col("orders") >= min_orders), "frequent_sets"
            )
        )
        frequent_prefixes = _trim_basket_suffixes(
            candidates.join(itemsets_by_level[-1], "product_ids", "left_semi")
        )
        next_prefixes = frequent_prefixes.groupBy("product_ids", "rest").agg(
            *sum_columns(["orders"])
        )
        scratch_table = ScratchTable(
            next_prefixes, "growing_sets", supersedes=scratch_table
        )
        prefixes = scratch_table.rows
    return union_by_name(itemsets_by_level)


def frequent_sets(
    order_details: DataFrame, support_divisor: int = 1000, min_count: int = 5
) -> DataFrame:
    """Return itemsets with support >= 1 / ``support_divisor`` and at least ``min_count`` orders, with support and lift.

    Baskets are pruned to individually frequent products. There are at most ``support_divisor`` times as many
    of those as an average order contains, which bounds the basket size regardless of order size or data volume.
    """
    order_products = materialize(
        order_details.select("order_id", "product_id").distinct(), "order_products"
    )
    order_count = order_products.select("order_id").distinct().count()
    min_orders = max(min_count, -(-order_count // support_divisor))
    frequent_items = materialize(
        order_products.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_orders),
        "singles",
    )

    by_order = order_products.join(frequent_items, "product_id", "left_semi").groupBy(
        "order_id"
    )
    baskets = by_order.agg(
        F.sort_array(F.collect_list("product_id")).alias("rest")
    ).filter(F.size("rest") > 1)
    itemsets = _mine_frequent_itemsets(
        materialize(
            baskets.groupBy("rest").agg(F.count("*").alias("orders")), "baskets"
        ),
        min_orders,
    )

    itemset_products = itemsets.withColumn(
        "product_id", F.explode(F.split("product_ids", ",").cast("array<bigint>"))
    )
    support = F.col("orders") / order_count
    return (
        itemset_products.join(frequent_items, "product_id")
        .groupBy("product_ids", "orders")
        .agg(
            F.count("*").cast("int").alias("set_size"),
            support.alias("support"),
            (support / F.product(F.col("count") / order_count)).alias("lift"),
        )
        .select("product_ids", "set_size", "orders", "support", "lift")
    )


def run_frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the sets of products, of any size, that are often ordered together."""
    return frequent_sets(ParquetSource(spark, source_dir)["order_details"])
