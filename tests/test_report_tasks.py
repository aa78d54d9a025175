"""Tests that reports by product name keep tasks small regardless of the number of order lines."""

import re

import pytest

from salesmart.operators import parallelism
from salesmart.plans.dashboard import charts, rollups
from salesmart.sources.tables import ParquetSource
from tests.compare import to_sorted_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_not_sorted_when_product_files_fit_broadcast_threshold(
    spark, mixed_dir, configure
):
    size_bytes = parallelism.estimated_bytes(
        ParquetSource(spark, mixed_dir)["products"]
    )
    configure("spark.sql.autoBroadcastJoinThreshold", str(size_bytes))
    assert "Sort [productid" not in get_executed_plan(
        charts.run_orders_by_product(spark, mixed_dir)
    )


@pytest.mark.parametrize(
    "run",
    [
        charts.run_orders_by_product,
        charts.run_top_products,
        rollups.run_category_product_rollup,
    ],
)
def test_order_count_parallelism_scales_with_input_size(
    spark, mixed_dir, monkeypatch, run
):
    expected = to_sorted_rows(run(spark, mixed_dir))
    min_tasks = 2 * max(
        spark.sparkContext.defaultParallelism, parallelism.get_shuffle_partitions(spark)
    )
    size_bytes = parallelism.estimated_bytes(
        ParquetSource(spark, mixed_dir)["order_details"]
    )
    monkeypatch.setattr(
        parallelism, "INPUT_BYTES_PER_TASK", size_bytes // min_tasks, raising=False
    )
    report_df = run(spark, mixed_dir)
    assert any(
        int(n) >= min_tasks
        for n in re.findall(
            r"hashpartitioning\(orderid#\w+, (\d+)\)", get_executed_plan(report_df)
        )
    )
    assert to_sorted_rows(report_df) == expected
