"""Test product affinity shuffle volume and neighbour counts for overlapping small and large orders."""

import random

import pytest

from salesmart.plans.learning import affinity
from tests.compare import to_sorted_rows
from tests.handmade import make_source_df
from tests.traffic import traffic


def test_iterations_do_not_reshuffle_order_lines(spark):
    details = spark.range(60_000).selectExpr(
        "id div 3 AS order_id", "pmod(xxhash64(id), 50) AS product_id"
    )
    with traffic(spark) as metrics:
        actual = affinity.compute_product_affinity(details).collect()
    assert [row.neighbours for row in actual] == [49] * 50
    assert sum(row.score for row in actual) == pytest.approx(1)
    assert 0 < metrics["shuffled_rows"] < 2 * 60_000


@pytest.mark.parametrize("large_order", [1, 8])
def test_product_pairs_are_counted_once_regardless_of_order_size(spark, large_order):
    rng = random.Random(3)
    orders = [set(rng.sample(range(-5, 70), rng.randint(2, 6))) for _ in range(60)]
    orders += [set(range(30)), set(range(30)), set(range(20, 45)), set(range(0, 60, 4))]
    details = make_source_df(
        spark,
        "order_details",
        [(n, product) for n, order in enumerate(orders) for product in order],
    )
    expected = [
        (p, len(set().union(*(o for o in orders if p in o))) - 1)
        for p in sorted(set().union(*orders))
    ]
    assert (
        to_sorted_rows(
            affinity.neighbour_counts(
                affinity.build_order_baskets(details), large_order
            )
        )
        == expected
    )


def test_single_product_orders_produce_no_rows(spark):
    assert (
        affinity.compute_product_affinity(
            make_source_df(spark, "order_details", [(1, 1), (2, 2), (2, 2)])
        ).collect()
        == []
    )
