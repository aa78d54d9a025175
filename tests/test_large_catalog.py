"""Tests that reports by product name keep tasks small when the product catalog is too large for the shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators import joins
from salesmart.plans.dashboard import charts
from salesmart.sources.tables import ParquetSource
from tests.compare import assert_same_rows
from tests.handmade import write_source


@pytest.fixture
def shop(tmp_path, configure, monkeypatch):
    """Write skewed orders: all have product 1, and some add a same-name, null-name, unmatched or regular product."""
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "_MOST_BYTES_HASHED", 100)
    line_keys = [
        (order_id, product_id)
        for order_id in range(600)
        for product_id in range(1, 6)
        if order_id % product_id == 0
    ]
    return write_source(
        tmp_path,
        order_details=[(*line_key, "2.50", 4, "0.10") for line_key in line_keys],
        order_headers=[(order_id, "A", None, "1997-01-01") for order_id in range(600)],
        products=[
            (1, "Awl", None, 1),
            (2, "Awl", None, 1),
            (3, "Bolt", None, 2),
            (4, None, None, 2),
        ],
        categories=[(1, "Tools"), (2, "Parts")],
    )


def test_product_join_does_not_sort_order_lines(spark, shop):
    report_df = charts.run_top_products(spark, shop)
    assert list(map(tuple, report_df.collect())) == [("Awl", 600), ("Bolt", 200)]
    assert (
        "Sort [productid"
        not in report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_join_preserves_rows_and_distributes_skewed_key(spark, shop):
    source = ParquetSource(spark, shop)
    nullable_keys = {key: F.nullif(key, F.lit(3)) for key in ("order_id", "product_id")}
    lines_df = source["order_details"].withColumns(nullable_keys)
    lookup_df = source["products"].select("product_id", "product_name")
    joined_df = joins.join_lookup(
        lines_df, lookup_df, "product_id", sized_like=lookup_df, spread_by="order_id"
    )
    assert_same_rows(joined_df, lines_df.join(lookup_df, "product_id", "left"))
    partition_counts_df = (
        joined_df.filter("product_id = 1").groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 300
