"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference implementation."""

from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import shingles_numpy, shingles_sql
from salesmart.llm.line_dedup import dedup_lines, run_line_dedup
from salesmart.llm.minhash import SKETCH_COLUMNS, LineMatchConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    label_connected_components,
    table,
)


def shingles(line):
    return {line[start : start + 10] for start in range(max(len(line) - 9, 1))}


def similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_dedup_lines(rows):
    """Return the deduplicated text for each distinct ``(doc_id, text)`` row."""
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    shingle_sets = {
        line: shingles(line)
        for _, text in sorted_rows
        for line in (text or "").split("\n")
        if line.encode().strip()
    }
    component_by_line = label_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ],
    )
    unseen_components = set(component_by_line.values())
    result = {}
    for doc_id, text in sorted_rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            if (
                line not in component_by_line
                or component_by_line[line] in unseen_components
            ):
                retained_lines.append(line)
                unseen_components.discard(component_by_line.get(line))
        result[doc_id, text] = text and "\n".join(retained_lines)
    return result


def make_edge_case_corpus():
    base_words = generate_text(1, 120).split()
    passage = generate_text(2, 40)
    template = generate_text(3, 60)
    long_line = generate_text(4, 20_000)
    sliding_windows = [
        " ".join(base_words[start : start + 60]) for start in range(0, 60, 3)
    ]
    near_duplicates = [f"{template} {n}" for n in range(40)]
    shared_prefix_lines = [
        f"{passage} {generate_text(100 + n // 2, 12)} {n}" for n in range(40)
    ]
    lines = [
        *sliding_windows[::2],
        *sliding_windows[1::2],
        *near_duplicates,
        *shared_prefix_lines,
        long_line,
        f"{long_line} 😀",
    ]
    rows = [
        (100 + n, f"{generate_text(500 + n, 8)}\n{line}\n\nshared footer")
        for n, line in enumerate(lines)
    ]
    duplicate_row = (50, "once\nonce\nonly in a repeated row")
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *rows,
        duplicate_row,
        duplicate_row,
        (None, "x\nwithout an id"),
        (51, "once\n \nx"),
    ]


@pytest.mark.parametrize("use_numpy", [False, True])
@pytest.mark.parametrize("crowd", [1000, 3])
def test_keeps_first_line_of_each_component(spark, crowd, use_numpy):
    rows = make_edge_case_corpus()
    docs_df = documents(spark, rows).withColumns(
        {"original": F.col("text"), "n_chars": F.length("text").cast("long")}
    )
    actual = dedup_lines(
        docs_df, LineMatchConfig(crowd=crowd), use_numpy=use_numpy
    ).collect()
    assert len(actual) == len(rows)
    assert {
        (row.doc_id, row.original): row.text for row in actual
    } == reference_dedup_lines(rows)
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
    assert [row.lines_removed for row in actual if row.doc_id == 50] == [1, 1]
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("steps", [shingles_sql, shingles_numpy])
def test_lsh_banding_has_high_recall_at_threshold(spark, steps):
    pairs = [
        (
            f"{generate_text(n, 30)} {generate_text(n + 5000, 3)}",
            f"{generate_text(n, 30)} {generate_text(n + 9000, 3)}",
        )
        for n in range(2000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= similarity(*map(shingles, pair)) < 0.83]
    lines_df = table(
        spark,
        enumerate(line for pair in pairs for line in pair),
        node=pa.int64(),
        line=pa.string(),
    )
    buckets = {
        row.node: set(row.buckets)
        for row in steps.band_buckets(lines_df, LineMatchConfig()).collect()
    }
    assert len(pairs) > 500
    assert sum(
        bool(buckets[2 * n] & buckets[2 * n + 1]) for n in range(len(pairs))
    ) >= 0.985 * len(pairs)
    assert not any(buckets[2 * n] & buckets[2 * n + 2] for n in range(len(pairs) - 1))


@pytest.mark.parametrize("steps", [shingles_sql, shingles_numpy])
def test_each_differing_shingle_flips_one_sketch_bit(spark, steps):
    texts = [
        "ab" * 50,
        "😀" * 30,
        *(generate_text(1, 40)[:length] for length in range(1, 45)),
    ]
    lines_df = table(spark, enumerate(texts), node=pa.int64(), line=pa.string())
    sketches = steps.with_sketches(lines_df, LineMatchConfig()).collect()
    assert {row.line: row.size for row in sketches} == {
        text: len(shingles(text)) for text in texts
    }
    for left, right in combinations(sketches, 2):
        hamming_distance = sum(
            ((left[column] ^ right[column]) % 2**64).bit_count()
            for column in SKETCH_COLUMNS
        )
        cancelled_flips = (
            len(shingles(left.line) ^ shingles(right.line)) - hamming_distance
        )
        assert cancelled_flips in (0, 2, 4, 6, 8)


@pytest.mark.parametrize("use_numpy", [False, True])
def test_empty_input_returns_no_rows(spark, use_numpy):
    assert dedup_lines(documents(spark, []), use_numpy=use_numpy).collect() == []


def test_default_run_does_not_use_python_workers(spark, tmp_path, monkeypatch):
    docs_df = spark.sql(
        "SELECT id AS doc_id, 'a line' AS text, 'en' AS lang, 'a' AS source, 8L AS n_chars FROM range(2)"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *_, **__: pytest.fail("a step runs in Python"),
    )
    assert sorted(run_line_dedup(spark, str(tmp_path))["doc_id", "text"].collect()) == [
        (0, "a line"),
        (1, ""),
    ]
