"""Tests that compare recommendation selection with a linear scan of each product ranking."""

import random
from decimal import Decimal

import pytest

from salesmart.plans.learning import recommendations
from salesmart.sources.scratch import materialize
from tests.compare import to_sorted_rows
from tests.traffic import traffic

PRODUCTS_BY_CUSTOMER = {
    **{f"random {n}": set(random.Random(n).sample(range(100), 60)) for n in range(400)},
    **{f"first {n}": set(range(n)) for n in (1, 27, 31, 32, 33, 64, 97, 100)},
}


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (customer, product, Decimal(100 - product))
        for customer, products in PRODUCTS_BY_CUSTOMER.items()
        for product in products
    ]
    return materialize(
        spark.createDataFrame(
            rows, "customer_id string, productid bigint, interest decimal(8,4)"
        ),
        "t",
    )


def test_recommends_top_unpurchased_products_within_and_beyond_ranking_head(
    purchases, monkeypatch
):
    clusters_df = recommendations.cluster_customers(purchases)
    ranking = (
        recommendations.rank_products_by_cluster(purchases, clusters_df)
        .orderBy("position")
        .collect()
    )
    expected = []
    for customer, _, cluster in clusters_df.collect():
        candidates = [
            row
            for row in ranking
            if row.taste == cluster
            and row.productid not in PRODUCTS_BY_CUSTOMER[customer]
        ]
        expected += [
            (customer, rank, row.productid)
            for rank, row in enumerate(candidates[:5], 1)
        ]
    monkeypatch.setattr(recommendations, "_HEAD_PLACES", 37)
    assert to_sorted_rows(recommendations.recommend(purchases).drop("score")) == sorted(
        expected
    )


def test_recommendation_selection_shuffles_purchases_only_once(
    spark, purchases, many_partitions
):
    recommendations_df = recommendations.recommend(purchases)
    with traffic(spark) as metrics:
        recommendations_df.collect()
    assert metrics["shuffled_rows"] < 2 * sum(map(len, PRODUCTS_BY_CUSTOMER.values()))
