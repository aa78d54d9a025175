"""Tests for staging files, warehouse tables, keyed tables and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from salesmart.operators.keys import KeySet
from salesmart.schemas import PRODUCT_DIM, SUPPLIERS_DIM
from salesmart.sources import files
from salesmart.sources.files import list_names
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import SCRATCH_SETTING, ScratchTable, get_shared_folder
from salesmart.sources.warehouse import Warehouse, base_tables
from tests.compare import to_sorted_rows


def make_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)"
    )


def inject_write_failure(df):
    """Return ``df`` with a value column that raises on write unless the row's key is negative."""
    failing_value = F.when(F.col("key") < 0, F.col("value")).otherwise(
        F.raise_error("stop")
    )
    return df.repartition(2).withColumn("value", failing_value)


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_table_is_replaced_only_after_successful_write(spark, warehouse, partition_by):
    [old_file] = warehouse.replace_table(
        "t", make_key_value_df(spark, (1, "old")), partition_by
    ).inputFiles()
    warehouse.replace_view("v", f"SELECT key, value FROM {warehouse.qualified('t')}")
    with pytest.raises(Exception, match="stop"):
        warehouse.replace_table(
            "t",
            inject_write_failure(make_key_value_df(spark, (2, "broken"))),
            partition_by,
        )
    assert to_sorted_rows(warehouse.read("v")) == [(1, "old")]

    [new_file] = warehouse.replace_table(
        "t", make_key_value_df(spark, (3, "new")), partition_by
    ).inputFiles()
    assert to_sorted_rows(warehouse.read("v")) == [(3, "new")]
    assert list(base_tables(spark, warehouse.namespace)) == ["t"]
    superseded = [Path(folder).name for folder in warehouse.superseded_folders("t")]
    assert any(name in old_file for name in superseded) and not any(
        name in new_file for name in superseded
    )


@pytest.mark.parametrize(
    "statement, kept",
    [("incoming` RENAME", "old"), ("DROP", "new"), ("ready` RENAME", "new")],
)
def test_interrupted_replace_leaves_table_readable(
    spark, warehouse, monkeypatch, statement, kept
):
    warehouse.replace_table("t", make_key_value_df(spark, (1, "old")))
    original_sql = spark.sql

    def failing_sql(query):
        if statement in query:
            raise InterruptedError
        return original_sql(query)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", failing_sql)
        warehouse.replace_table("t", make_key_value_df(spark, (1, "new")))
    assert to_sorted_rows(Warehouse(spark, warehouse.namespace).read("t")) == [
        (1, kept)
    ]


def test_append_once_recovers_from_partial_move_without_duplicates(
    spark, warehouse, monkeypatch
):
    warehouse.replace_table("t", make_key_value_df(spark, (1, "first")), "key")
    warehouse.replace_partitions("t", make_key_value_df(spark, (1, "old")), "key", [1])
    batch_df = make_key_value_df(spark, (1, "new"), (2, "new"))
    original_move = files.move

    def failing_move(session, path, destination):
        if "key=2" in path:
            raise InterruptedError
        original_move(session, path, destination)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        warehouse.append_once("t", batch_df, "key", "batch")
    for _ in range(2):
        warehouse.append_once("t", batch_df, "key", "batch")
    assert to_sorted_rows(warehouse.read("t").select("key", "value")) == [
        (1, "new"),
        (1, "old"),
        (2, "new"),
    ]


def test_replace_partitions_modifies_only_target_partitions(spark, warehouse):
    initial_files = warehouse.replace_table(
        "t", make_key_value_df(spark, (1, "stays"), (2, "old"), (3, "goes")), "key"
    ).inputFiles()
    warehouse.replace_partitions(
        "t", make_key_value_df(spark, (2, "new"), (4, "added")), "key", [2, 3, 4, 5]
    )
    result_df = warehouse.read("t")
    assert to_sorted_rows(result_df.select("key", "value")) == [
        (1, "stays"),
        (2, "new"),
        (4, "added"),
    ]
    assert [
        "key=1" in path for path in set(initial_files) & set(result_df.inputFiles())
    ] == [True]
    assert warehouse.superseded_folders("t") == []
    with pytest.raises(
        ValueError, match="outside the partitions being replaced: key=1"
    ):
        warehouse.replace_partitions(
            "t", make_key_value_df(spark, (1, "stray")), "key", [2]
        )


def test_replace_table_does_not_overwrite_managed_table(spark, warehouse):
    make_key_value_df(spark, (1, "theirs")).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(ValueError, match="not created by a load"):
        warehouse.replace_table("t", make_key_value_df(spark, (2, "ours")))
    assert to_sorted_rows(warehouse.read("t")) == [(1, "theirs")]


def test_names_and_locations_are_safe_from_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid name"):
        Warehouse(spark, "sales; DROP DATABASE x")
    warehouse = Warehouse(spark, "oddly_placed", tmp_path / "it's here")
    assert to_sorted_rows(
        warehouse.replace_table("t", make_key_value_df(spark, (1, "a")))
    ) == [(1, "a")]
    assert list((tmp_path / "it's here" / "t").iterdir())


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_patches=2)
    assert not table.exists()
    for rows in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")], [(1, "d")]):
        table.upsert(make_key_value_df(spark, *rows))

    reopened = KeyedTable(spark, tmp_path, ["key"])
    assert reopened.version() == 3
    assert to_sorted_rows(reopened.read()) == [(1, "d"), (2, "b"), (3, "c")]
    assert to_sorted_rows(reopened.read(version=1)) == [(1, "a"), (2, "b"), (3, "b")]
    assert to_sorted_rows(
        reopened.lookup(
            KeySet(make_key_value_df(spark, (3, ""), (9, "")).select("key")), version=1
        )
    ) == [(3, "b")]
    assert to_sorted_rows(reopened.written_since(1)) == [(1, "d"), (3, "c")]
    with pytest.raises(ValueError, match="already at version 3"):
        reopened.upsert(make_key_value_df(spark, (1, "e")), version=3)


@pytest.mark.parametrize(
    "stored_rows, snapshot_rewritten", [(3, True), (100_000, False)]
)
def test_compaction_rewrites_snapshot_unless_much_larger_than_patches(
    spark, tmp_path, stored_rows, snapshot_rewritten
):
    table = KeyedTable(spark, tmp_path, ["key"], max_patches=3)
    table.upsert(
        spark.range(stored_rows).selectExpr("int(id) AS key", "'stored' AS value")
    )
    initial_files = set(table.read().inputFiles())
    for value in "abcd":
        table.upsert(make_key_value_df(spark, (1, value), (-ord(value), "added")))

    result_df = table.read()
    assert to_sorted_rows(result_df.groupBy("value").count()) == [
        ("added", 4),
        ("d", 1),
        ("stored", stored_rows - 1),
    ]
    assert initial_files.isdisjoint(result_df.inputFiles()) == snapshot_rewritten
    active_folders = {Path(path).parent.name for path in result_df.inputFiles()}
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        len(active_folders) <= 3
        and len(superseded) >= 3
        and active_folders.isdisjoint(superseded)
    )


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="stop"):
        table.upsert(
            inject_write_failure(
                make_key_value_df(spark, (-1, "written"), (1, "broken"))
            )
        )
    assert (table.version(), to_sorted_rows(table.read())) == (0, [(1, "a")])


def test_list_names_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a,b {c}"
    names = ["1", "x,y", "z} %20"]
    assert list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert list_names(spark, str(folder)) == names
    assert list_names(spark, str(folder / "1")) == []


def test_scratch_table_uses_configured_folder_and_is_deleted_on_drop(spark):
    table = ScratchTable(make_key_value_df(spark, (1, "a")), "trial")
    [folder] = Path(spark.conf.get(SCRATCH_SETTING)).glob("*/trial_*")
    table.drop()
    assert not folder.exists()


def test_scratch_folder_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    )
    assert get_shared_folder(session) == "hdfs:///warehouse"
