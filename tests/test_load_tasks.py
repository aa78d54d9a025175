"""Tests that load parallelism scales with input size, so that tasks do not spill while sorting."""

import pytest

from salesmart.operators import parallelism
from salesmart.plans.migration.archive import run_archive_into_fact
from salesmart.plans.quality.validated_load import run_validated_fact_load
from salesmart.session import defaults
from tests.handmade import write_source


@pytest.mark.parametrize("run", [run_validated_fact_load, run_archive_into_fact])
def test_large_load_is_not_limited_by_shuffle_partition_count(
    spark, tmp_path, configure, monkeypatch, run
):
    source_dir = write_source(
        tmp_path,
        order_details=[(order_id, 1, "2.50", 4, "0.10") for order_id in range(2000)],
        order_headers=[(order_id, "A", None, "1997-01-01") for order_id in range(2000)],
    )
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(parallelism, "INPUT_BYTES_PER_TASK", 2000, raising=False)
    with defaults(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        loaded_df = run(spark, source_dir)
    assert sorted(row.orderid for row in loaded_df.collect()) == list(range(2000))
    assert sum("/order_details_fact/" in path for path in loaded_df.inputFiles()) > 5
