"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from salesmart.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
    run_simhash_classes,
    simhash,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    label_connected_components,
    table,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << (63 - n)
        for n, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]


def test_simhash_matches_reference_implementation():
    for text in [*EDGE_CASE_TEXTS[1:], "Two Words", "ÉA éa b", "a b c " * 25_000]:
        assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_corpus_clusters_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = label_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert any(doc_id != root for doc_id, root in roots.items())
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(texts)
    ]
    assert (
        sorted(map(tuple, run_simhash_classes(spark, corpus_dir).collect())) == expected
    )


@pytest.mark.parametrize("tile_size", [4096, 40, 1])
def test_tiling_preserves_components_for_chains_dense_clusters_and_boundary_values(
    spark, tile_size
):
    rng, values = random.Random(tile_size), {0, 7, 15, 2**64 - 1, 2**64 - 8, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            values.add(value)
    values |= {
        value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)
    }
    signed = {value - (value >> 63 << 64) for value in values}
    edges = find_near_duplicate_edges(
        table(spark, zip(signed), fingerprint=pa.int64()),
        SimHashConfig(tile_size=tile_size),
    ).collect()
    assert label_connected_components(signed, edges) == label_connected_components(
        signed, find_near_duplicate_pairs({v: v for v in signed})
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (3, None),
        (4, ""),
        (2, " \n"),
        (None, "A b"),
        (8, "a B"),
        (None, "alone"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = documents(spark, [*rows, (6, long_text), (5, f"{long_text} more")])
    clusters = [
        (row.doc_id, row.component_id)
        for row in cluster_near_duplicates(docs).collect()
    ]
    expected = [
        (3, 2),
        (4, 2),
        (2, 2),
        (None, 8),
        (8, 8),
        (None, None),
        (7, 7),
        (7, 7),
        (6, 5),
        (5, 5),
    ]
    assert sorted(clusters, key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        2,
        5,
        7,
        8,
        None,
    ]
    assert_extra_columns_preserved(deduplicated_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
