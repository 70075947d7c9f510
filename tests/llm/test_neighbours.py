"""Tests for nearest-neighbour search over learned partitions against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from dosewatch.llm.learned_partitions import build_index, find_nearest_neighbours
from dosewatch.llm.routing import partition_graph, fit_router
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.normal(size=(12, 16))[rng.integers(12, size=count)] + rng.normal(
        size=(count, 16)
    )


def search_neighbours(spark, rows: list[tuple], query_filter: str, k: int) -> list:
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "id", "partition", "rank"
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter(query_filter), k
    )
    return sorted(neighbours_df.collect())


def test_graph_partitions_are_balanced_and_learnable_with_low_edge_cut():
    rng = np.random.default_rng(0)
    vectors = generate_clustered_vectors(rng, 1200)
    neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    labels = partition_graph(vectors, neighbours, 6, rng)
    assert 190 <= np.bincount(labels).min() and np.bincount(labels).max() <= 210
    assert (labels[neighbours] == labels[:, None]).mean() > 0.65
    router = fit_router(vectors, labels[:, None], 6, rng)
    assert (router.logits(vectors).argmax(axis=1) == labels).mean() > 0.85


def test_recall_and_scores_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = generate_clustered_vectors(rng, 5100) * rng.uniform(0.5, 2, (5100, 1))
    vectors[::3] = vectors[0]
    results = search_neighbours(
        spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0", 10
    )
    hits = 0
    for query_id, start in zip(
        range(0, 5100, 10), range(0, len(results), 10), strict=True
    ):
        rows, scores = results[start : start + 10], (vectors * vectors[query_id]).sum(
            axis=1
        )
        scores[query_id] = -np.inf
        assert [(row.query_id, row.rank) for row in rows] == [
            (query_id, n) for n in range(1, 11)
        ]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:10])
        )
    assert hits / len(results) >= 0.9
    assert results[0].measured_recall == pytest.approx(hits / len(results), abs=0.04)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (4, [-1, 0]),
        (4, [-1, 0]),
        (4, [-2, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9, 9])]
    results = search_neighbours(spark, rows, "vec_id = 1 OR vec_id > 4", 20)
    assert [row[:4] for row in results] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_query_probes_partitions_until_it_has_k_candidates(spark):
    vectors = generate_clustered_vectors(np.random.default_rng(2), 200)
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    query_df = embeddings_df.filter("vec_id = 0")
    assert index.sizes.sum() == 200 and index.sizes.max() < 100
    assert (
        find_nearest_neighbours(index, query_df, k=100, target_recall=0.01).count()
        == 100
    )


def test_empty_input_returns_no_neighbours(spark):
    assert search_neighbours(spark, [], "true", 5) == []
