"""Rank products by their centrality in the co-purchase graph.

The edge between two products is weighted by the number of orders containing both. An order of n products implies
n x n edges, so scores are propagated from products to orders and back instead, which gives the same sum at a cost
linear in the number of order lines. Only the exact neighbour count needs product pairs, and for large orders it
pairs equivalence classes of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.centrality import basket_page_rank
from salesmart.operators.joins import join_grouped
from salesmart.operators.parallelism import map_concurrently
from salesmart.operators.ranking import first_per_group
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources.scratch import ScratchTable, materialize
from salesmart.sources.tables import ParquetSource


def build_order_baskets(order_details: DataFrame) -> DataFrame:
    """Collect the distinct products of each multi-product order into a sorted ``items`` array."""
    by_order = order_details.filter(F.col("order_id").isNotNull()).groupBy("order_id")
    return by_order.agg(
        F.sort_array(F.collect_set("product_id")).alias("items")
    ).filter(F.size("items") > 1)


def _map_to_canonical_ids(basket_items: DataFrame, id_col: str, by: str) -> DataFrame:
    """Map each ``id_col`` value to its canonical ID (``twin``): the smallest ID with the same set of ``by`` values.

    Sets are compared by a 128-bit hash, so they never have to be collected.
    """
    signature = F.struct(
        [F.bit_xor(F.xxhash64(F.lit(seed), by)) for seed in (0, 1)]
    ).alias("signature")
    signatures = basket_items.groupBy(id_col).agg(signature)
    canonical_ids = signatures.groupBy("signature").agg(
        F.min(id_col).alias("twin"), F.count("*").alias("twins")
    )
    return join_grouped(signatures, canonical_ids, ["signature"]).drop("signature")


def _generate_product_pairs(baskets: DataFrame) -> DataFrame:
    """Return distinct co-purchased (``productid``, ``partner``) pairs in both directions, shuffling only one."""
    exploded = baskets.select("items", F.posexplode("items").alias("place", "low"))
    pairs = exploded.select(
        "low",
        F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("high"),
    )
    partner = (
        F.when(F.col("productid") == F.col("low"), F.col("high"))
        .otherwise(F.col("low"))
        .alias("partner")
    )
    return (
        pairs.distinct()
        .withColumn("productid", F.explode(F.array("low", "high")))
        .select("productid", partner)
    )


def neighbour_counts(baskets: DataFrame, large_order: int = 500) -> DataFrame:
    """Return the exact number of distinct products that each product shares an order with.

    Pairs are enumerated for orders of up to ``large_order`` products. For larger orders, identical baskets are
    deduplicated and products in the same orders form an equivalence class: two large, partly overlapping orders
    yield three classes. A class's largest order is counted from its size alone, and only its other orders are
    expanded into pairs. A pair found in both small and large orders is counted once.
    """
    size = F.size("items")
    pairs = _generate_product_pairs(baskets.filter(size <= large_order))
    large_baskets = baskets.filter(size > large_order)
    basket_items = large_baskets.select(
        "order_id",
        (size - 1).cast("long").alias("partners"),
        F.explode("items").alias("productid"),
    )
    canonical_orders = _map_to_canonical_ids(
        basket_items, "order_id", by="productid"
    ).filter(F.col("order_id") == F.col("twin"))
    deduped_items = basket_items.join(canonical_orders, "order_id", "left_semi")
    with ScratchTable(
        _map_to_canonical_ids(basket_items, "productid", by="order_id"), "product_twins"
    ) as product_classes:
        canonical_products = product_classes.filter(F.col("productid") == F.col("twin"))
        with ScratchTable(
            deduped_items.join(canonical_products, "productid").drop("productid"),
            "basket_classes",
        ) as basket_classes:
            largest_orders = first_per_group(
                basket_classes, ["twin"], [F.desc("partners"), "order_id"]
            ).drop("twins")
            order_contents = basket_classes.select(
                "order_id", F.col("twin").alias("other"), "twins"
            )
            other_orders = basket_classes.join(
                largest_orders, ["twin", "order_id"], "left_anti"
            ).select("twin", "order_id")
            class_pairs = (
                other_orders.join(order_contents, "order_id")
                .select("twin", "other", "twins")
                .distinct()
            )
            extra_class_pairs = join_grouped(
                class_pairs, largest_orders, ["twin"]
            ).join(order_contents, ["order_id", "other"], "left_anti")
            partial_counts = largest_orders.select("twin", "partners").union(
                extra_class_pairs.select("twin", "twins")
            )
            class_totals = partial_counts.groupBy("twin").agg(
                F.sum("partners").alias("neighbours")
            )

            partner_classes = product_classes.select(
                F.col("productid").alias("partner"), F.col("twin").alias("other")
            )
            pairs_with_classes = pairs.join(product_classes, "productid").join(
                partner_classes, "partner"
            )
            pairs_in_largest = join_grouped(
                pairs_with_classes, largest_orders, ["twin"]
            ).join(order_contents, ["order_id", "other"], "left_semi")
            pairs_in_others = pairs_with_classes.join(
                extra_class_pairs, ["twin", "other"], "left_semi"
            )
            contributions = (
                join_grouped(product_classes, class_totals, ["twin"])
                .select("productid", "neighbours")
                .union(pairs.select("productid", F.lit(1)))
                .union(pairs_in_largest.select("productid", F.lit(-1)))
                .union(pairs_in_others.select("productid", F.lit(-1)))
            )
            return materialize(
                contributions.groupBy("productid").agg(
                    F.sum("neighbours").alias("neighbours")
                ),
                "neighbours",
            )


def affinity_scores(
    baskets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of co-purchased products over ``iterations`` steps. Scores sum to 1."""
    return basket_page_rank(baskets, iterations, damping).toDF("productid", "score")


def compute_product_affinity(order_details: DataFrame) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of every product ever ordered with another."""
    with defaults(order_details.sparkSession, SMALL_PARTITION_SETTINGS), ScratchTable(
        build_order_baskets(order_details), "baskets"
    ) as baskets:
        metric_fns = [neighbour_counts, affinity_scores]
        neighbours, scores = map_concurrently(
            order_details.sparkSession, lambda fn: fn(baskets), metric_fns
        )
    return neighbours.join(scores, "productid")


def run_product_affinity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return compute_product_affinity(ParquetSource(spark, source_dir)["order_details"])
