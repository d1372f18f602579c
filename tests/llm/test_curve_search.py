"""Tests comparing curve-based approximate nearest neighbour search with brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from geomarts.llm import curve_search, queries
from geomarts.llm.curve_search import SearchConfig, find_nearest_neighbours
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results, vectors, k=20):
    """Return mean recall@k after validating each query's scores, ranks and result count."""
    vectors, recalls = vectors.astype(float), []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        neighbours = sorted(
            (row.rank, row.vec_id, row.score)
            for row in results
            if row.query_id == query_id
        )
        ranks, ids, actual_scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[ids], abs=1e-12)
        assert ids == sorted(ids, key=lambda n: (-scores[n], n))
        recalls.append(len(set(ids) & set(expected_ids)) / k)
    return np.mean(recalls)


def run_search(table, vectors, config):
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    ).collect()


def test_narrow_window_meets_recall_target_on_clustered_vectors(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=4_000)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    assert recall(run_search(table, vectors, SearchConfig(window=25)), vectors) >= 0.95


def test_calibrated_window_meets_recall_target_with_duplicates_and_small_tiles(
    table, monkeypatch
):
    monkeypatch.setattr(curve_search, "TILE_QUERIES", 40)
    monkeypatch.setattr(curve_search, "TILE_PLACES", 700)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1_500, 16)) * rng.uniform(0.5, 2, (1_500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    assert (
        recall(run_search(table, vectors, SearchConfig(trial_queries=40)), vectors)
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table([*rows, rows[1], *enumerate(invalid_vectors, 20)], VECTORS_SCHEMA)
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 20")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(table, rows):
    vectors_df = table(rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_nearest_embeddings_meets_recall_target(spark, data_root):
    embeddings = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    results = queries.nearest_embeddings(spark, f"{data_root}/sf0.1").collect()
    assert recall(results, np.stack(embeddings["embedding"].to_numpy())) >= 0.9
