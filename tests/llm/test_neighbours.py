"""Tests for nearest neighbour search, using brute-force search as the reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import neighbours
from skyledger.llm.forest import RandomProjectionForest
from skyledger.llm.neighbours import VectorIndex
from skyledger.llm.queries import embedding_neighbours
from tests.llm.corpus import create_df, read_rows, write_corpus


def exact_neighbours(vectors, query_id, k):
    scores = {
        vec_id: float(np.cumsum(vectors[query_id] * vector)[-1])
        for vec_id, vector in vectors.items()
    }
    return sorted(
        ((vec_id, s) for vec_id, s in scores.items() if vec_id != query_id),
        key=lambda x: (-x[1], x[0]),
    )[:k]


def collect_neighbours(df):
    results = defaultdict(list)
    for row in df.orderBy("query_id", "rank").collect():
        results[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def compute_recall(results, vectors, k):
    return np.mean(
        [
            len(set(hits) & set(exact_neighbours(vectors, query, k))) / k
            for query, hits in results.items()
        ]
    )


def test_recall_on_realistic_embeddings(spark, training_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(training_dir, "embeddings")
    }
    results = collect_neighbours(embedding_neighbours(spark, training_dir))
    assert results.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert all(
        len(set(hits)) == 20 and hits == sorted(hits, key=lambda x: -x[1])
        for hits in results.values()
    )
    assert compute_recall(results, vectors, 20) >= 0.95


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors, queries and an index for 40 clusters. Norms vary, and a third of the vectors are identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 12)).repeat(75, axis=0) + 0.1 * rng.normal(
        size=(3000, 12)
    )
    points = (
        (points * rng.uniform(0.8, 1.25, (3000, 1))).astype(np.float32).astype(float)
    )
    points[::3] = 2 * points[0]
    embeddings_df = create_df(spark, enumerate(points.tolist()), "embeddings")
    index = VectorIndex.build(embeddings_df, k=5, trees=6, leaf_size=4, sample_size=500)
    return dict(enumerate(points)), embeddings_df.filter("vec_id % 20 = 0"), index


def test_probe_count_tuned_on_sample_generalizes_to_other_queries(clustered):
    vectors, queries_df, index = clustered
    probes = index.probes_for(queries_df, recall=0.98, max_queries=100)
    assert probes < 2**index.forest.depth / 2
    assert (
        compute_recall(collect_neighbours(index.search(queries_df, probes)), vectors, 5)
        >= 0.9
    )


def test_probing_every_leaf_is_exact_even_in_small_blocks(
    clustered, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 140)
    monkeypatch.setattr(neighbours, "MAX_PENDING_SCORES", 100)
    vectors, queries_df, index = clustered
    expected = {
        query: exact_neighbours(vectors, query, 5) for query in range(0, 3000, 20)
    }
    assert collect_neighbours(index.search(queries_df, probes=10**6)) == expected
    assert (
        collect_neighbours(index.brute_force(queries_df, max_queries=150)) == expected
    )


def test_search_expands_when_probed_leaves_have_too_few_candidates(clustered):
    _, queries_df, index = clustered
    assert [
        len(hits)
        for hits in collect_neighbours(index.search(queries_df, probes=1)).values()
    ] == [5] * 150


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [math.inf, math.nan],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (1, [-1]),
        (None, [9, 9]),
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=rows + [(20 * n, v) for n, v in enumerate(invalid_vectors, 1)],
    )
    assert collect_neighbours(embedding_neighbours(spark, data_dir)) == {
        0: [(2, 2), (3, 2), (1, -1)]
    }


def test_search_order_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(2).normal(size=(100, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = RandomProjectionForest.fit(
        points[1:], max_norm=1.0, trees=3, depth=6, seed=0
    )
    order = list(forest.search_order(5 * points[0]))
    assert order[:3] == forest.leaves_of(points)[0].tolist()
    assert sorted(order) == list(range(3 * 64))
