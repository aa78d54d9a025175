"""Tests for mixing sources according to target weights."""

import math
from collections import Counter

import pytest

from salesmart.llm.mixing import mix_sources, repetition_rates
from tests.llm.samples import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def test_copy_counts_are_poisson_distributed_at_target_rates(spark):
    sources = ["web"] * 9000 + ["books"] * 1000 + ["spam"] * 500
    docs_df = documents(
        spark, [(doc_id, "same size", source) for doc_id, source in enumerate(sources)]
    )
    rates_df = repetition_rates(
        docs_df, {"web": 3, "books": 1, "absent": 5}, epochs=8000 / 10500
    )
    expected_rates = {"web": 2 / 3, "books": 2, "spam": 0}
    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        expected_rates
    )

    mixed = mix_sources(docs_df, rates_df).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {(row.doc_id, row["copy"]) for row in mixed} == {
        (doc_id, i) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    }
    for source, rate in expected_rates.items():
        histogram = Counter(
            copy_counts[doc_id] for doc_id, name in enumerate(sources) if name == source
        )
        for count in range(5):
            poisson_pmf = math.exp(-rate) * rate**count / math.factorial(count)
            assert histogram[count] / histogram.total() == pytest.approx(
                poisson_pmf, abs=2 / math.sqrt(histogram.total())
            )

    shuffle_keys = [row.shuffle_key for row in mixed]
    assert shuffle_keys == sorted(shuffle_keys) and {
        row.source for row in mixed[:50]
    } == {"web", "books"}
    assert mix_sources(docs_df.repartition(3), rates_df).collect() == mixed
    assert mix_sources(docs_df, rates_df, seed=1).collect() != mixed


def test_samples_large_rate_despite_exp_underflow(spark):
    docs_df = documents(spark, [(doc_id, "tiny", "rare") for doc_id in range(4)])
    copy_counts = (
        mix_sources(docs_df, repetition_rates(docs_df, epochs=2000))
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert [row["count"] for row in copy_counts] == pytest.approx([2000] * 4, abs=200)


def test_includes_edge_case_rows_and_null_source(spark):
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", ""),
        (20, None, "blank"),
    ]
    rows += [(21, "twice", "a"), (21, "twice", "a"), (22, "long " * 20_000, "a")]
    docs_df = documents(spark, rows)
    rates_df = repetition_rates(docs_df, temperature=1, epochs=20)
    assert [row.rate for row in rates_df.collect()] == pytest.approx([20] * 4)
    mixed = mix_sources(docs_df, rates_df).collect()
    assert {row[:3] for row in mixed} == set(rows)
    assert_extra_columns_preserved(mixed)


def test_default_weights_are_proportional_to_sqrt_of_size(spark):
    docs_df = documents(spark, [(1, "x" * 899, "large"), (2, "x" * 99, "small")])
    assert {row.source: row.weight for row in repetition_rates(docs_df).collect()} == {
        "large": 0.75,
        "small": 0.25,
    }
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(docs_df, {"large": -1})


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, repetition_rates(docs_df, {None: 1})).collect() == []
