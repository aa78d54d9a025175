"""Tests for splitting documents into shards balanced by byte size."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from salesmart.llm.sharding import assign_shards, run_balanced_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def assert_balanced(rows, num_shards, tolerance=0.001):
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    target_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    end_offsets = accumulate(sum(row.size for row in shard) for shard in rows_by_shard)
    assert all(
        abs(end_offset - i * target_size) <= max_deviation
        for i, end_offset in enumerate(end_offsets, start=1)
    )


def test_assigns_each_document_once_and_balances_shards(spark, corpus_dir, texts):
    rows = run_balanced_shards(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_balanced(rows, 40)


def test_splits_skewed_key_and_colocates_duplicate_pairs(spark):
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n // 3 + 1, 12)) for n in range(3000)
    ] + [(3000, generate_text(-1, 60))]
    actual = assign_shards(documents(spark, rows), shards=5).collect()
    assert_balanced(actual, 5)
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        generate_text(0, 12)
    }


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (9, "long " * 300_000),
    ]
    sharded_df = assign_shards(documents(spark, rows), shards=3)
    actual = sharded_df.collect()
    assert sorted(row.size for row in actual) == sorted(
        len((text or "").encode()) + 16 for _, text in rows
    )
    assert_balanced(actual, 3)
    assert_extra_columns_preserved(actual)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_plan_has_single_shuffle_and_empty_input_returns_no_rows(spark, corpus_dir):
    plan = (
        run_balanced_shards(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert assign_shards(documents(spark, []), shards=4).collect() == []
