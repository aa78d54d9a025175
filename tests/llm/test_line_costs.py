"""Tests that line deduplication optimizations reduce work without changing results."""

from itertools import permutations

import pyarrow as pa

from salesmart.llm import shingles_sql
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.minhash import LineMatchConfig
from salesmart.sources.scratch import materialize
from tests.llm.samples import documents, generate_text, table
from tests.llm.test_line_dedup import shingles, similarity
from tests.traffic import generate_incompressible_text, traffic


def test_lines_without_candidate_matches_are_not_shuffled(spark, many_partitions):
    rows = [
        (n, f"{generate_incompressible_text(n, 10_000)}\nshared footer")
        for n in range(100)
    ]
    docs_df = materialize(documents(spark, rows), "documents")
    with traffic(spark) as metrics:
        deduped_df = dedup_lines(docs_df)
    assert metrics["shuffled_bytes"] < 100 * 10_000 / 2
    assert sorted(deduped_df["doc_id", "lines_removed"].collect()) == [
        (n, int(n > 0)) for n in range(100)
    ]


def test_pair_verification_matches_exact_jaccard_across_line_lengths(spark):
    text = generate_text(1, 1000).replace("e", "é").replace("t", "😀")
    prefixes = [
        text[:length] for length in (*range(8, 24), 89, 109, 110, 1999, 2000, 2001)
    ]
    edited = [
        f"{text[:pos]}#{text[pos + 1 : length]}"
        for pos in (0, 11, 12, 50)
        for length in (98, 99, 100)
    ]
    texts = [
        *prefixes,
        *edited,
        text[:98],
        text[:99],
        "ab" * 6,
        "ab" * 50,
        text[:109] + "x" * 80,
    ]
    lines_df = table(spark, enumerate(texts), node=pa.int64(), line=pa.string())
    sketches_df = materialize(
        shingles_sql.with_sketches(lines_df, LineMatchConfig()), "profiles"
    )
    pairs_df = sketches_df.crossJoin(
        sketches_df.toDF(*(f"other_{name}" for name in sketches_df.columns))
    ).filter("node != other_node")
    shingle_sets = list(map(shingles, texts))
    expected = [
        (a, b)
        for a, b in permutations(range(len(texts)), 2)
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert (
        sorted(shingles_sql.matching_pairs(pairs_df, LineMatchConfig()).collect())
        == expected
    )
