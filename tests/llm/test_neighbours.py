"""Tests for nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import make_dataframe, tuples
from tests.llm.corpus import SCHEMAS, read_corpus_rows
from tickerflow.llm import chi_square, neighbours, queries
from tickerflow.llm.neighbours import (
    KdTree,
    ProjectedIndex,
    find_nearest_neighbours,
    recall,
)


def table(spark, vectors):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    return make_dataframe(spark, SCHEMAS["embeddings"], rows)


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 20
) -> dict[tuple, float]:
    scores = vectors.astype(float)[query_ids] @ vectors.astype(float).T
    scores[range(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, kind="stable")[:, :k]
    per_query = zip(query_ids, scores, top_k)
    return {
        (query_id, vec_id): row[vec_id]
        for query_id, row, neighbour_ids in per_query
        for vec_id in neighbour_ids
    }


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(1001, 3))
    indices = np.concatenate(
        [batch for batch, _ in KdTree(points).nearest_first(points[7])]
    )
    assert sorted(indices) == list(range(1001))
    assert np.diff(np.linalg.norm(points[indices] - points[7], axis=1)).min() > -1e-5


def test_chi_square_approximation_matches_reference_values():
    assert chi_square.quantile(0.95, 12) == pytest.approx(21.026, rel=0.002)
    assert chi_square.cdf(12.592, 6) == pytest.approx(0.95, abs=0.002)


def test_search_terminates_early_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 64)), 50, 0) + rng.normal(
        0, 0.2, (5000, 64)
    )
    candidates = []
    original_nearest_first = KdTree.nearest_first

    def spy_nearest_first(tree, point):
        for indices, distance in original_nearest_first(tree, point):
            candidates.extend(indices)
            yield indices, distance

    monkeypatch.setattr(KdTree, "nearest_first", spy_nearest_first)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(5000), vectors, neighbours.NUM_PROJECTIONS, seed=0)
    threshold = chi_square.quantile(neighbours.CONFIDENCE, neighbours.NUM_PROJECTIONS)
    neighbour_ids, _ = index.search(0, vectors[0], 20, threshold)
    assert [(0, vec_id) for vec_id in neighbour_ids] == list(
        brute_force_neighbours(vectors, range(1))
    )
    assert len(candidates) < 250


def test_recall_across_shards_and_blocks_with_unnormalised_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4000, 24)) * rng.uniform(1, 2, (4000, 1))).astype(
        np.float32
    )
    embeddings_df = table(spark, enumerate(vectors))
    query_df = embeddings_df.filter("vec_id % 100 = 0")
    partition_options = {"shard_rows": 1500, "block_rows": 15}
    exact_df = find_nearest_neighbours(
        query_df, embeddings_df, confidence=1, **partition_options
    )
    expected = brute_force_neighbours(vectors, range(0, 4000, 100))
    assert [(row[0], row[2]) for row in tuples(exact_df)] == list(expected)
    assert (
        recall(
            find_nearest_neighbours(query_df, embeddings_df, **partition_options),
            exact_df,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (13, [1.0, 0.0]),
        (12, [1.0, 5.0]),
        (11, [-2.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    embeddings_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0]), valid_rows[2]],
    )
    embeddings_df = embeddings_df.withColumns({"score": lit(1), "shard": lit(2)})
    query_df = embeddings_df.filter("vec_id <= 10")
    actual = tuples(find_nearest_neighbours(query_df.union(query_df), embeddings_df))
    assert actual == [(10, 1, 12, 1), (10, 2, 13, 1), (10, 3, 11, -2), (10, 4, 11, -2)]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 17)).astype(np.float32)
    vectors[::3] = 5 * vectors[0]
    embeddings_df = table(spark, enumerate(vectors))
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 2997"), embeddings_df, shard_rows=1000
    )
    assert [row[2] for row in tuples(result_df)] == list(range(0, 60, 3))


def test_query_meets_recall_target_with_exact_scores(spark, market):
    rows = sorted(read_corpus_rows(market, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 20)
    )
    actual = {
        (row[0], row[2]): row[3]
        for row in tuples(queries.nearest_embeddings(spark, market))
    }
    assert len(actual) == len(expected)
    matches = [
        pair
        for pair in actual
        if actual[pair] == pytest.approx(expected.get(pair), abs=1e-12)
    ]
    assert len(matches) >= 0.9 * len(expected)
