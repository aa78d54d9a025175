"""Test exact top-k vector search against brute-force scoring."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm.impact_index import ImpactIndex
from salesmart.llm.sql import NEAREST_VECTORS
from salesmart.llm.vector_search import (
    build_index,
    quantise,
    run_nearest_vectors,
    search,
)
from tests.compare import assert_same_rows
from tests.llm.samples import table


def vectors(spark, rows):
    embeddings = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return quantise(
        embeddings.withColumns(
            {name: F.lit(0) for name in ("vector", "shard", "score")}
        )
    )


@pytest.mark.parametrize("reach", [0, 1, 30, 10**8])
def test_shard_returns_top_k_and_breaks_ties_by_smallest_id(reach):
    matrix = np.random.default_rng(reach).integers(-reach, reach + 1, (400, 12))
    matrix[::3] = matrix[0]
    results = list(ImpactIndex.of(np.arange(400) * 2, matrix).search(matrix[:30], 5))
    assert sorted(query for query, _, _ in results) == list(range(30))
    for query, ids, scores in results:
        assert (
            list(zip(-scores, ids))
            == sorted(zip(-matrix @ matrix[query], range(0, 800, 2)))[:5]
        )


def test_early_termination_skips_low_impact_postings():
    matrix = np.random.default_rng(0).integers(-1, 2, (500, 8))
    matrix[:3, 0] = 1000
    index = ImpactIndex.of(np.arange(500), matrix)
    assert np.all(np.diff(np.abs(index.impacts)) <= 0)
    # Set postings after the first segment out of bounds so that reading any of them fails.
    index.postings[index.ends[0] :] = 10**6
    [(_, candidates)] = index.possible_members(matrix, matrix[:1], 3)
    assert candidates.tolist() == [0, 1, 2]


def test_search_raises_on_int64_score_overflow():
    matrix = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        list(ImpactIndex.of(np.arange(2), matrix).search(matrix, 1))


def test_search_matches_reference_sql_regardless_of_sharding(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_VECTORS).to_arrow_table()
    assert_same_rows(run_nearest_vectors(spark, corpus_dir), expected)
    vectors_df = quantise(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"))
    actual = search(
        build_index(vectors_df, shard_rows=60),
        vectors_df.filter("vec_id % 20 = 0"),
        k=20,
        block_rows=3,
    )
    assert_same_rows(actual, expected)


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded(spark):
    invalid_rows = [
        (10, None),
        (11, [1, None]),
        (12, [float("nan"), 1]),
        (13, [float("-inf"), 1]),
        (None, [1, 1]),
    ]
    vectors_df = vectors(
        spark,
        [
            *invalid_rows,
            (0, [1, -0.01]),
            (1, [0.5]),
            (1, [0.5]),
            (2, []),
            (3, [0, 1, 1]),
            (4, [0.5, 0]),
        ],
    )
    index = build_index(vectors_df, shard_rows=1)
    actual = (
        search(index, vectors_df.filter("vec_id % 10 = 0"), k=20)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 1, 2048),
        (0, 2, 4, 2048),
        (0, 3, 2, 0),
        (0, 4, 3, -64),
    ]
    assert (
        search(index, vectors_df.filter("vec_id = 0"), k=1, skip_own=False)
        .first()
        .vec_id
        == 0
    )
    assert search(build_index(vectors(spark, [])), vectors_df, k=3).collect() == []
