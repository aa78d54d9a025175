"""Tests for exporting the fact table in key order without shuffling its wide rows."""

import pytest
from pyspark.sql import functions as F

from salesmart import model
from tests.compare import assert_same_rows
from tests.handmade import make_source


@pytest.fixture
def source(spark):
    """Return a source with 3,000 order lines across 300 orders."""
    lines = [
        (order_id, product_id, "2.50", 4, "0.10")
        for product_id in range(10)
        for order_id in range(300)
    ]
    return make_source(
        spark,
        order_details=lines,
        order_headers=[(order_id, "A") for order_id in range(300)],
    )


@pytest.mark.parametrize("large_order, broadcast", [(1, "-1"), (50, "-1"), (50, "10m")])
def test_sorted_fact_preserves_rows_and_splits_large_order_across_partitions(
    spark, many_partitions, configure, large_order, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    regular_lines = [
        (order_id, product_id, "2.50", 4, "0.10")
        for product_id in (2, 1, 2)
        for order_id in range(20, 0, -1)
    ]
    null_key_lines = [(7, None), (8, None), (None, 1)]
    source = make_source(
        spark,
        order_details=[
            *regular_lines,
            *((7, -product_id) for product_id in range(300)),
            *null_key_lines,
        ],
        order_headers=[
            *((order_id, "AB"[order_id % 2]) for order_id in range(3, 25)),
            (7, "A"),
            (8, None),
            (None, "A"),
        ],
        customers=[("A", "one"), ("A", "the same id again")],
    )
    sorted_df = model.fact_in_key_order(source, large_order)
    assert_same_rows(sorted_df, model.fact(source))
    rows = sorted_df.select("orderid", "productid", F.spark_partition_id()).collect()
    sort_keys = [
        (order_id, product_id is not None, product_id)
        for order_id, product_id, _ in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        len({partition_id for order_id, _, partition_id in rows if order_id == 7}) > 3
    )
