"""Test the shuffle volume, sorting and on-disk output of jobs."""

import csv
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from salesmart.plans.dashboard.presets import preset_orders
from salesmart.plans.incremental import catch_up
from salesmart.plans.migration.publish import publish
from salesmart.schemas import FACT, SUPPLIERS_DIM
from salesmart.session import defaults
from salesmart.streaming.lines import StagingIngest
from tests.compare import to_sorted_rows
from tests.handmade import make_source


@pytest.fixture
def source(spark):
    return make_source(
        spark,
        order_details=[
            (order, product, "2.50", 4, "0.10")
            for order in range(200)
            for product in (1, 2)
        ],
        order_headers=[
            (order, "A", None, f"1997-0{order % 3 + 1}-01") for order in range(200)
        ],
        customers=[("A", 'Two\nlines, "quoted"')],
    )


def read_decompressed_records(directory):
    records = []
    for path in sorted(Path(directory).glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            header, *data = csv.reader(file)
        assert header == FACT.headers
        records += data
    return records


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    first, second = (defaults(spark, {"salesmart.trial": "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("salesmart.trial", None) == "on"
    assert spark.conf.get("salesmart.trial", None) is None


@pytest.fixture
def shuffled_bytes(spark):
    """Yield a function that returns the total bytes of shuffle files written since the test started."""
    local_dirs = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(str(local_dir)).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        yield lambda: sum(
            path.stat().st_size for path in list_shuffle_files() - existing_files
        )


def test_order_counts_are_exact_for_boundary_preset_ids(spark):
    presets = [-(2**63), -65, -1, 0, 1, 63, 64, 2**63 - 1]
    rows = [
        (preset, order, name)
        for n, preset in enumerate(presets)
        for order in range(n + 1)
        for name in ("a", None)
    ]
    matched_df = spark.createDataFrame(
        rows * 2, "preset_id bigint, orderid bigint, name string"
    )
    assert to_sorted_rows(preset_orders(matched_df, "name")) == [
        (preset, "a", n + 1) for n, preset in enumerate(presets)
    ]


def test_large_table_is_partitioned_into_sorted_files_without_shuffle(
    spark, warehouse, configure, shuffled_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = spark.range(3000, numPartitions=2).selectExpr(
        "-id AS key", "int(id % 3) AS part"
    )
    stored_df = warehouse.replace_table("t", df, "part", ["key"])
    assert shuffled_bytes() == 0
    keys_per_file = [
        pq.read_table(path.removeprefix("file://"))["key"].to_pylist()
        for path in stored_df.inputFiles()
    ]
    assert len(keys_per_file) == 6 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert sorted(sum(keys_per_file, [])) == list(range(-2999, 1))


def test_catch_up_temporarily_lowers_file_open_cost(
    spark, source, warehouse, monkeypatch
):
    config_key = "spark.sql.files.openCostInBytes"
    observed_values = []
    monkeypatch.setattr(
        catch_up,
        "rebuild_orders",
        lambda *_: observed_values.append(spark.conf.get(config_key, None)),
    )
    catch_up.catch_up(source, publish(source, warehouse, [FACT]), datetime.max)
    assert (observed_values, spark.conf.get(config_key, None)) == (["1MB"], None)


def test_compaction_concatenates_files_without_sorting(spark, warehouse):
    even_df, odd_df = (
        spark.range(start, 6, 2, 1).selectExpr("id AS key", "1 AS part")
        for start in (0, 1)
    )
    warehouse.replace_table("t", even_df, "part", ["key"])
    warehouse.append_once("t", odd_df, "part", "odd", ["key"])
    warehouse.merge_files("t", "part", 1, 1)
    assert len(warehouse.read("t").inputFiles()) == 1
    assert [row.key for row in warehouse.read("t").collect()] in (
        [0, 2, 4, 1, 3, 5],
        [1, 3, 5, 0, 2, 4],
    )
