"""Tests for quartile digests and their difference score."""

from itertools import combinations
from statistics import mean

import pyarrow as pa
from pyspark.sql import functions as F

from salesmart.llm.fingerprints import (
    difference,
    digest,
    fingerprint_documents,
    similarity_score,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
)


def quartile_codes(fingerprint):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(fingerprint)[4:]
        for shift in (6, 4, 2, 0)
    ]


def reference_difference(left, right):
    checksum_diff, *scale_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left)[:4], bytes.fromhex(right))
    )
    body_diff = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(quartile_codes(left), quartile_codes(right))
    )
    return min(
        300,
        bool(checksum_diff)
        + sum(diff and 1 + 12 * (diff - 1) for diff in scale_diffs)
        + body_diff,
    )


def compare_fingerprints(spark, pairs):
    pairs_df = table(spark, pairs, one=pa.string(), other=pa.string())
    return pairs_df.select(
        difference(F.col("one"), F.col("other")),
        similarity_score(F.col("one"), F.col("other")),
    ).collect()


def test_digest_quartiles_match_reference_triplet_counts():
    data = generate_text(1, 1500).encode()
    counts = [0] * 128
    for start in range(len(data)):
        window = data[start : start + 5].ljust(5, b"\0")
        for power, offsets in enumerate(combinations(range(1, 5), 2), start=1):
            triplet = sum(window[offset] << 8 * offset for offset in (0, *offsets))
            counts[triplet * 0x9E3779B97F4A7C15**power % 2**64 >> 57] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    assert quartile_codes(digest(data)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    mean_scores = []
    for num_replaced in (0, 5, 200, 400):
        text_pairs = [
            (
                generate_text(n, 400),
                f"{generate_text(n, 400 - num_replaced)} {generate_text(n + 99, num_replaced)}".strip(),
            )
            for n in range(30)
        ]
        digest_pairs = [
            (digest(original.encode()), digest(edited.encode()))
            for original, edited in text_pairs
        ]
        actual = compare_fingerprints(spark, digest_pairs)
        assert [row[0] for row in actual] == [
            reference_difference(*pair) for pair in digest_pairs
        ]
        mean_scores.append(mean(row[1] for row in actual))
    assert (
        mean_scores[0] == 1
        and mean_scores[1] > 0.9 > mean_scores[2] > 0.5 > mean_scores[3]
    )


def test_difference_is_bounded_and_propagates_nulls(spark):
    empty_digest = digest(b"")
    long_digest = digest(generate_text(1, 5000).encode())
    assert list(
        map(
            tuple,
            compare_fingerprints(
                spark,
                [
                    (empty_digest, long_digest),
                    (empty_digest, empty_digest),
                    (None, long_digest),
                ],
            ),
        )
    ) == [
        (300, 0),
        (0, 1),
        (None, None),
    ]


def test_fingerprints_full_text_of_every_row(spark):
    long_text = "long " * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (8, long_text),
        (9, f"{long_text}!"),
    ]
    actual = fingerprint_documents(
        documents(spark, rows).withColumn("fingerprint", F.lit(0))
    ).collect()
    assert [row.fingerprint for row in actual] == [
        digest((text or "").encode()) for _, text in rows
    ]
    assert len({row.fingerprint for row in actual}) == len(rows) - 2
    assert_extra_columns_preserved(actual)
    assert fingerprint_documents(documents(spark, [])).collect() == []
