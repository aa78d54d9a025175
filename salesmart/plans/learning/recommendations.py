"""Cluster-based product recommendations.

Customers are clustered by purchase history and recommended their cluster's top products that they have not bought.
This avoids scoring every customer-product pair, so the cost scales only with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.clustering import k_means
from salesmart.operators.columns import union_by_name
from salesmart.operators.joins import with_lookup_hint
from salesmart.operators.measures import drop_null_labels
from salesmart.operators.ordered import BlockWindow
from salesmart.operators.ranking import top_per_group
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, replacing

_PURCHASE_KEY = ["customer_id", "productid"]
# Smoothing prior: add this many average customers to each cluster to stabilize the scores of small clusters.
_PRIOR_CUSTOMERS = 20
# Number of top-ranked products per cluster to broadcast. The remaining ranks use a shuffle join.
_HEAD_PLACES = 4096
_BITS_PER_WORD = 32


def cluster_customers(
    purchases: DataFrame, num_clusters: int = 16, num_buckets: int = 2**14
) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of purchased products (``owned``).

    All purchases are used. Products are hashed into ``num_buckets`` buckets, which bounds the feature vector size
    even for the largest customer, and IDF down-weights buckets that many customers buy from.
    """
    bucket = F.pmod(F.xxhash64("productid"), F.lit(num_buckets))
    customer_buckets = purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned"), F.collect_set(bucket).alias("buckets")
    )
    profiles = materialize(customer_buckets, "profiles")
    if profiles.isEmpty():
        return profiles.select("customer_id", "owned", F.lit(0).alias("taste"))

    stages = [
        HashingTF(
            inputCol="buckets",
            outputCol="bought",
            numFeatures=2 * num_buckets,
            binary=True,
        ),
        IDF(inputCol="bought", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(profiles).transform(profiles)
    clustered = k_means(features, "customer_id", num_clusters).transform(features)
    return materialize(
        clustered.select("customer_id", "owned", F.col("prediction").alias("taste")),
        "tastes",
    )


def rank_products_by_cluster(purchases: DataFrame, tastes: DataFrame) -> DataFrame:
    """Rank all products for each cluster by the smoothed mean implicit rating (``interest``) of its members."""
    cluster_sizes = tastes.groupBy("taste").agg(F.count("*").alias("members"))
    rating_sums = (
        _with_clusters(purchases, tastes)
        .groupBy("productid", "taste")
        .agg(F.sum("interest").alias("sum"))
    )
    per_product = rating_sums.groupBy("productid").agg(
        F.map_from_entries(F.collect_list(F.struct("taste", "sum"))).alias("by_taste"),
        F.sum("sum").alias("overall"),
    )
    scoring_cols = {
        "tastes": cluster_sizes.agg(
            F.collect_list(F.struct("taste", "members"))
        ).scalar(),
        "prior": _PRIOR_CUSTOMERS
        * F.col("overall").cast("double")
        / cluster_sizes.agg(F.sum("members")).scalar(),
    }
    cluster_rating_sum = F.zeroifnull(F.try_element_at("by_taste", F.col("taste")))
    score = (cluster_rating_sum + F.col("prior")) / (
        F.col("members") + _PRIOR_CUSTOMERS
    )
    cluster_products = per_product.withColumns(scoring_cols).select(
        "*", F.inline("tastes")
    )
    ranking = cluster_products.select(
        "taste", "productid", score.alias("score"), (-score).alias("best_first")
    )
    return BlockWindow(by=["taste"], order=["best_first", "productid"]).numbered(
        ranking
    )


def recommend(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return up to ``top_k`` of the highest-ranked unpurchased products for each customer in ``purchases``.

    For a customer who has bought n products, these are within the first n + ``top_k`` ranks of their cluster. Only
    those ranks are checked, using one bit each.
    """
    customer_clusters = cluster_customers(purchases)
    ranking = materialize(
        rank_products_by_cluster(purchases, customer_clusters).withColumnRenamed(
            "position", "place"
        ),
        "rankings",
    )
    customers = customer_clusters.select(
        "customer_id", "taste", (F.col("owned") + top_k).alias("reach")
    )
    unpurchased_ranks = _get_unpurchased_ranks(
        customers, _get_purchased_ranks(purchases, customers, ranking), top_k
    )
    recommendations = top_per_group(
        unpurchased_ranks, ["customer_id"], ["place"], top_k
    ).join(ranking, ["taste", "place"])
    return recommendations.select("customer_id", "position", "productid", "score")


def _with_clusters(purchases: DataFrame, tastes: DataFrame) -> DataFrame:
    return purchases.join(with_lookup_hint(tastes), "customer_id")


def _get_purchased_ranks(
    purchases: DataFrame, customers: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return purchases ranked within the customer's limit (``reach``). Few limits exceed the broadcast top ranks."""
    join_keys = ["taste", "productid"]
    in_head = F.col("place") <= _HEAD_PLACES
    large_customers = materialize(
        customers.filter(F.col("reach") > _HEAD_PLACES), "large_customers"
    )
    head = _with_clusters(purchases, customers).join(
        F.broadcast(ranking.filter(in_head)), join_keys
    )
    tail = _with_clusters(purchases, large_customers).join(
        ranking.filter(~in_head), join_keys
    )
    return union_by_name([head, tail]).filter(F.col("place") <= F.col("reach"))


def _get_unpurchased_ranks(
    customers: DataFrame, purchased_ranks: DataFrame, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` ranks not in ``purchased_ranks`` from each word of a customer's rank bitmap."""
    key_cols = ["customer_id", "taste"]
    width = _BITS_PER_WORD
    empty_words = customers.selectExpr(
        *key_cols,
        f"explode(sequence(0L, (reach - 1) div {width})) AS word",
        "0L AS bits",
    )
    purchased_bits = purchased_ranks.selectExpr(
        *key_cols,
        f"(place - 1) div {width}",
        f"shiftleft(1L, int((place - 1) % {width}))",
    )
    bitmap_words = (
        empty_words.union(purchased_bits)
        .groupBy(*key_cols, "word")
        .agg(F.bitwise_not(F.bit_or("bits")).alias("free"))
    )
    candidate_bits = bitmap_words.selectExpr(
        "*", f"explode(sequence(0, {width - 1})) AS bit"
    )
    selected_bits = candidate_bits.filter(
        (F.getbit("free", "bit") == 1)
        & (F.expr("bit_count(free & (shiftleft(1L, bit) - 1))") < top_k)
    )
    return selected_bits.selectExpr(*key_cols, f"word * {width} + bit + 1 AS place")


def _implicit_rating(lines: Column) -> Column:
    """Return the log-scaled purchase count. Decimals make sums order-independent, so ties are deterministic."""

    def log_scale(count: Column) -> Column:
        return F.log1p(count).cast("decimal(8,4)")

    # Casting double to decimal is slow, so use constant expressions for the most common counts.
    return F.coalesce(
        *(F.when(lines == n, log_scale(F.lit(n))) for n in range(4)), log_scale(lines)
    )


def backtest(lines: DataFrame, cutoff: date) -> DataFrame:
    """Build recommendations from the order lines before ``cutoff`` and flag whether each was ``bought_later``."""
    before_cutoff = F.col("orderdate") < cutoff
    by_customer_product = drop_null_labels(lines, ["customer_id", "orderdate"]).groupBy(
        _PURCHASE_KEY
    )
    rating = _implicit_rating(F.count_if(before_cutoff)).alias("interest")
    history = materialize(
        by_customer_product.agg(
            rating, F.bool_or(~before_cutoff).alias("bought_later")
        ),
        "purchases",
    )
    recommendations = recommend(history.filter(F.col("interest") > 0))
    holdout = history.filter(F.col("interest") == 0).select(
        *_PURCHASE_KEY, "bought_later"
    )
    evaluated = recommendations.join(holdout, _PURCHASE_KEY, "left").fillna(
        False, ["bought_later"]
    )
    return evaluated.select(*recommendations.columns, "bought_later")


def run_product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = date(1998, 1, 1)
) -> DataFrame:
    """Recommend five products per customer and flag those that the customer later bought."""
    source = ParquetSource(spark, source_dir)
    return backtest(
        model.order_lines(
            replacing(source, order_headers=with_lookup_hint(source["order_headers"]))
        ),
        cutoff,
    )
