"""Tests that product aggregation parallelism scales with catalog size."""

from pyspark.sql import functions as F

from salesmart.operators import parallelism
from salesmart.plans.dashboard.rollups import run_category_product_rollup
from salesmart.plans.dashboard.sql import CATEGORY_ROLLUP
from salesmart.session import defaults
from tests.compare import assert_matches_sql
from tests.handmade import write_source


def test_large_catalog_rollup_is_distributed_across_tasks(
    spark, tmp_path, configure, monkeypatch
):
    source_dir = write_source(
        tmp_path,
        order_details=[
            (product // 3, product, "2.50", 4, "0.10") for product in range(900)
        ],
        order_headers=[(order, "A", None, "1997-01-01") for order in range(300)],
        products=[
            (product, f"Item {product}", None, product % 2) for product in range(900)
        ],
        categories=[(0, "Tools"), (1, "Parts")],
    )
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    configure("spark.sql.files.maxPartitionBytes", "1m")
    monkeypatch.setattr(parallelism, "INPUT_BYTES_PER_TASK", 2000)
    with defaults(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        report_df = run_category_product_rollup(spark, source_dir)
        assert_matches_sql(report_df, CATEGORY_ROLLUP, source_dir)
        partition_counts = report_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 300
