"""Test sort task sizes and scratch table columns when loading the archive into the fact table."""

from pyspark.sql import functions as F

from salesmart.operators import parallelism
from salesmart.plans.migration import archive
from salesmart.session import defaults
from salesmart.sources.scratch import ScratchTable
from salesmart.sources.tables import ParquetSource
from tests.handmade import write_source

LARGE_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_fact_sort_uses_small_tasks_despite_large_advisory_partition_size(
    spark, tmp_path, configure, monkeypatch
):
    source_dir = write_source(
        tmp_path,
        order_details=[(order, 1, "2.50", 4, "0.10") for order in range(2000)],
        order_headers=[(order, "A", None, "1997-01-01") for order in range(2000)],
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_bytes = parallelism.estimated_bytes(
        ParquetSource(spark, source_dir)["order_details"]
    )
    monkeypatch.setattr(
        parallelism,
        "INPUT_BYTES_PER_TASK",
        input_bytes // max(16, spark.sparkContext.defaultParallelism),
    )
    with defaults(spark, LARGE_TASK_SETTINGS):
        fact_df = archive.run_archive_into_fact(spark, source_dir)
    assert sorted(row.orderid for row in fact_df.collect()) == list(range(2000))
    assert (
        max(
            row["count"]
            for row in fact_df.groupBy(F.input_file_name()).count().collect()
        )
        < 400
    )


def test_raw_csv_text_is_not_written_to_scratch_tables(spark, tmp_path, monkeypatch):
    scratch_columns = []

    def scratch_table_spy(df, label):
        scratch_columns.extend(df.columns)
        return ScratchTable(df, label)

    monkeypatch.setattr(archive, "ScratchTable", scratch_table_spy)
    # Synthetic records: one valid and one truncated.
    records = [
        (1, "a.csv", 2, "7,1,2.50,4,0.10,1994-07-01" + "," * 12),
        (2, "a.csv", 3, "8,1,2."),
    ]
    fact_df = archive.run_archive_into_fact(
        spark, write_source(tmp_path, archive_records=records)
    )
    assert [(row.orderid, row.netrevenue) for row in fact_df.collect()] == [(7, 9)]
    assert "orderid" in scratch_columns and "csv_text" not in scratch_columns
