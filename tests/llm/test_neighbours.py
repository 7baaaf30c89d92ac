"""Tests for multi-index hashing and nearest neighbour search, checked against brute force."""

import numpy as np
import pytest

from quotelytics.llm.binary_codes import BinaryCoder, MultiIndex, code_distances
from quotelytics.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpora import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("rows", [1, 50, 3000])
@pytest.mark.parametrize("radius", [0, 7, 30, 55, 128])
def test_multi_index_returns_all_codes_within_radius(rows, radius):
    rng = np.random.default_rng(rows)
    bits = (rng.random((rows, 128)) < rng.random((rows, 1)) / 2) ^ (
        rng.random(128) < 0.5
    )
    codes = np.packbits(bits, axis=1).view(np.int64)
    index = MultiIndex(codes, radius)
    for row in range(min(rows, 20)):
        expected = np.flatnonzero((bits != bits[row]).sum(axis=1) <= radius)
        assert index.within_radius(codes[row]).tolist() == expected.tolist()


def test_learned_codes_preserve_clusters():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(8, 24)), 50, axis=0) + rng.normal(
        0, 0.1, (400, 24)
    )
    coder = BinaryCoder.learn(
        vectors, np.linalg.norm(vectors, axis=1).max(), 64, seed=1
    )
    codes = coder.item_codes(vectors)
    distances = code_distances(codes, codes[0])
    assert distances[:50].max() < distances[50:].min()


@pytest.mark.parametrize("norm_spread", [0.0, 0.7])
def test_recall_against_brute_force_across_shards_and_blocks(spark, norm_spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, norm_spread, (3000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    config = SearchConfig(
        shard_rows=1000, block_queries=60, training_rows=500, calibration_queries=50
    )
    rows = nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, config).collect()

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {(q, n) for q in range(0, 3000, 20) for n in np.argsort(-scores[q])[:10]}
    assert len(rows) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in rows} & expected) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in rows
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_skips_invalid_vectors_and_returns_all_items_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [9.0, 9.0, 9.0],
    ]
    rows = (
        valid
        + [(None, [5.0, 5.0])]
        + [(10 * (i + 1), vec) for i, vec in enumerate(invalid)]
    )
    df = with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    knn_df = nearest_neighbours(df, df.where("vec_id % 10 = 0"), 20)
    assert [dtype for _, dtype in knn_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(map(tuple, knn_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_breaks_ties_by_id_for_identical_vectors(spark):
    vector = np.random.default_rng(0).normal(size=33).tolist()
    df = spark.createDataFrame(
        [(vec_id, vector) for vec_id in range(900)], EMBEDDINGS_SCHEMA
    )
    knn_df = nearest_neighbours(
        df, df.where("vec_id = 2"), 5, SearchConfig(shard_rows=200)
    )
    assert [row.vec_id for row in sorted(knn_df.collect())] == [0, 1, 3, 4, 5]


def test_returns_no_neighbours_for_empty_inputs_or_self_match(spark):
    df = spark.createDataFrame([(0, [1.0])], EMBEDDINGS_SCHEMA)
    for items_df, queries_df in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        assert nearest_neighbours(items_df, queries_df, 3).count() == 0
