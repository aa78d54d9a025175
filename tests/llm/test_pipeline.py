"""Stage-by-stage tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.corpus import read_table
from salesmart.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents

OUTPUT_NAMES = ["score", "lines_removed", "copy", "shuffle_key", "decoded"]


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, texts):
    labels_by_id = {
        row.doc_id: row.quality
        for row in read_table(spark, corpus_dir, "labels").collect()
    }
    high_quality_id = next(
        doc_id
        for doc_id in sorted(labels_by_id)
        if labels_by_id[doc_id] and len(texts[doc_id]) > 2000
    )
    duplicate = (5000, texts[high_quality_id], "a")
    near_duplicate = (
        5001,
        texts[high_quality_id].replace("\n", " ").replace(" ", "\t"),
        "a",
    )
    edge_case_rows = [
        *((6000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, texts[high_quality_id][::-1], None),
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, text, "ab"[doc_id % 10 == 0]) for doc_id, text in texts.items()),
            duplicate,
            duplicate,
            near_duplicate,
            *edge_case_rows,
        ],
    )
    docs_df = docs_df.withColumns({name: F.lit(name) for name in OUTPUT_NAMES})
    input_columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        results.append(docs_df.collect())
    classified, line_deduped, near_deduped, mixed, encoded = (
        [row.doc_id for row in rows] for rows in results
    )

    assert sum(
        (doc_id in classified) == bool(label) for doc_id, label in labels_by_id.items()
    ) > 0.98 * len(labels_by_id)
    assert 5000 in classified and 5000 not in line_deduped
    lines = [
        line
        for row in results[1]
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert high_quality_id in near_deduped and set(near_deduped) < set(
        line_deduped
    ) <= set(classified)
    assert (
        set(mixed) < set(near_deduped)
        and 0.18 < sum(row.source == "b" for row in results[3]) / len(mixed) < 0.32
    )
    assert sorted(encoded, key=str) == sorted(mixed, key=str)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in results[4]
    )
    assert all(row[name] == name for row in results[4] for name in OUTPUT_NAMES)
    assert_extra_columns_preserved(results[4])


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns[-3:] == ["token_ids", "n_tokens", "lossless"]
        and result_df.collect() == []
    )
