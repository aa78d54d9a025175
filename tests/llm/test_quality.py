"""Tests for the quality classifier and its boosted tree model."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm.boosting import BoostingConfig, fit_trees
from salesmart.llm.corpus import read_table
from salesmart.llm.quality import (
    classify_quality,
    filter_quality,
    held_out,
    run_quality_scores,
    train_quality_model,
)
from salesmart.llm.text_statistics import STATISTICS, describe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_trees_learn_xor_and_vectorized_predictions_match_tree_traversal():
    examples = np.random.default_rng(0).normal(size=(3000, 3))
    targets = (examples[:, 0] > 0.2) ^ (examples[:, 1] > -0.3)
    model = fit_trees(
        examples[:2000],
        targets[:2000].astype(int),
        BoostingConfig(trees=30, feature_share=1),
    )
    assert ((model.predict(examples[2000:]) > 0.5) == targets[2000:]).mean() > 0.97
    for example, probability in zip(examples[:20], model.predict(examples[:20])):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if example[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_computes_statistics_for_short_text():
    actual = dict(zip(STATISTICS, describe(b"Go go go go.\n\n- 42\n- 42"), strict=True))
    expected = {
        "words": 8,
        "lines": 3,
        "repeated_lines": 1 / 3,
        "letterless_words": 0.5,
        "capitals": 1 / 23,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not describe(b"").any()


def test_meets_minimum_recall_on_held_out_documents(spark, corpus_dir, texts):
    scores = {
        row.doc_id: row for row in run_quality_scores(spark, corpus_dir).collect()
    }
    assert scores.keys() == texts.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    held_out_rows = [
        row
        for row in read_table(spark, corpus_dir, "labels").collect()
        if scores[row.doc_id].held_out
    ]
    for quality, min_recall in [(1, 0.97), (0, 0.8)]:
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    labels_df = read_table(spark, corpus_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    baseline_model, flipped_model = (
        train_quality_model(docs_df, df, max_examples=150)
        for df in (labels_df, flipped_df.repartition(3))
    )
    assert baseline_model.leaves.any() and np.array_equal(
        baseline_model.leaves, flipped_model.leaves
    )


def test_scores_and_filters_edge_case_rows(spark):
    # Odd-numbered IDs get synthetic low-quality text in all caps.
    training_rows = [
        (n, generate_text(n, 30).upper() + "!!" if n % 2 else generate_text(n, 30))
        for n in range(100, 160)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        *training_rows,
        training_rows[0],
        (9, generate_text(2, 100_000)),
    ]
    label_rows = [
        *((n, 1 - n % 2) for n, _ in training_rows),
        (100, 1),
        (None, 0),
        (0, 0),
        (2, None),
        (999, 1),
    ]
    docs_df = documents(spark, rows)
    model = train_quality_model(docs_df, labels(spark, label_rows))
    scored_rows = classify_quality(
        docs_df.withColumn("score", F.lit("old")), model
    ).collect()
    assert (
        len(scored_rows) == len(rows) and scored_rows[0].score == scored_rows[1].score
    )
    assert [row.predicted for row in scored_rows[len(EDGE_CASE_TEXTS) :]] == [
        1,
        *[1, 0] * 30,
        1,
        1,
    ]
    filtered_rows = filter_quality(docs_df, model).collect()
    assert [row.text for row in filtered_rows] == [
        row.text for row in scored_rows if row.predicted
    ]
    assert_extra_columns_preserved(filtered_rows)


def test_model_without_training_data_accepts_all_documents(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    assert [
        (row.score, row.predicted)
        for row in classify_quality(documents(spark, [(1, "x")]), model).collect()
    ] == [(0.5, 1)]
    assert classify_quality(documents(spark, []), model).collect() == []
