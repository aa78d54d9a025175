"""Tests for driver memory usage when planning the corpus stages."""

import tracemalloc

from salesmart.llm import bpe, minhash
from salesmart.llm.line_dedup import dedup_lines
from salesmart.sources.scratch import ScratchTable
from tests.llm.samples import documents, generate_text


def test_code_point_ranges_has_low_peak_memory():
    tracemalloc.start()
    try:
        letter_ranges = bpe._code_point_ranges(r"\p{L}")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {(ord("A"), ord("Z")), (0xAC00, 0xD7A3)} < set(letter_ranges)
    assert peak_bytes < 2_000_000


def test_pair_search_plans_have_bounded_shuffle_count(
    spark, monkeypatch, many_partitions
):
    shuffle_counts = {}

    def scratch_table_spy(df, label, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts[label] = max(
            shuffle_counts.get(label, 0), plan.count("Exchange ")
        )
        return ScratchTable(df, label, **options)

    monkeypatch.setattr(minhash, "ScratchTable", scratch_table_spy)
    monkeypatch.setattr(
        "salesmart.operators.components.ScratchTable", scratch_table_spy
    )
    rows = [
        (n, f"{generate_text(1, 40)} {generate_text(100 + n, 12)}") for n in range(40)
    ]
    deduped_df = dedup_lines(documents(spark, rows), minhash.LineMatchConfig(crowd=3))
    assert sorted(deduped_df["doc_id", "text"].collect()) == rows
    assert (
        "divided_buckets" in shuffle_counts
        and max(shuffle_counts.get("line_pairs", 0), shuffle_counts["links"]) <= 12
    )
