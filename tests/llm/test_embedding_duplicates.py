"""Tests for the inverted multi-index against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from dosewatch.llm import multi_index
from dosewatch.llm.cliques import NO_CLIQUE, Cliques
from dosewatch.llm.multi_index import find_embedding_duplicates
from dosewatch.llm.product_grid import ProductGrid
from dosewatch.llm.vectors import l2_normalize
from tests.llm.corpus import smallest_in_component, table, with_conflicting_columns
from tests.support import measure_rows_read_by_tasks

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_duplicates(spark, rows, **options) -> list[tuple]:
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "id", "weight", "kept"
    )
    duplicates_df = find_embedding_duplicates(embeddings_df, 0.93, "label", **options)
    return sorted(row[:4] for row in duplicates_df.collect())


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = smallest_in_component(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, root, root == n)
        for n, root in component_ids.items()
    ]


@pytest.fixture(scope="module")
def crowd():
    """Return embedding rows and their expected results.

    The data has pairs close to the threshold, one third near-duplicates, and some exact duplicates.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 15))[rng.integers(300, size=1500)]
    vectors[:500] = vectors[0]
    vectors += rng.normal(size=vectors.shape) * rng.uniform(0.02, 0.35, (1500, 1))
    vectors[::25] = vectors[700]
    labels = rng.integers(2, size=1500)
    rows = list(zip(range(1500), vectors.tolist(), labels.tolist()))
    return rows, brute_force_duplicates(vectors, labels)


def test_nearest_cells_returns_cells_within_margin_in_distance_order():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(200, 9)))
    grid = ProductGrid.fit(vectors, 7, rng)
    centroids = np.array([[*row, *column] for row, column in product(*grid.codebooks)])
    for margin in (0, 0.3, 100):
        vector_indices, cell_ids = grid.nearest_cells(vectors, margin)
        for i, vector in enumerate(vectors):
            distances = ((centroids - vector) ** 2).sum(axis=1)
            expected_cells = np.argsort(distances)[
                : (distances <= distances.min() + margin).sum()
            ]
            assert cell_ids[vector_indices == i].tolist() == expected_cells.tolist()


def test_match_counts_and_components_equal_brute_force_across_blocks(
    spark, crowd, either_join, monkeypatch
):
    monkeypatch.setattr(multi_index, "_BLOCK_ROWS", 64)
    rows, expected = crowd
    assert collect_duplicates(spark, rows, target_recall=1.0) == expected


def test_all_pairs_in_clique_meet_threshold_including_at_boundary():
    angles = np.linspace(-0.5, 0.5, 2001)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    clique_ids = Cliques.fit(vectors, 0.93, np.random.default_rng(2)).of(vectors)
    same_clique = (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE)
    assert 0.93 <= (vectors @ vectors.T)[same_clique].min() < 0.931


def test_large_near_duplicate_group_has_linear_shuffle_cost(
    spark, tmp_path, monkeypatch
):
    """Comparing the 3,000 near-duplicates in blocks of 32 would shuffle over half a million rows."""
    monkeypatch.setattr(multi_index, "_BLOCK_ROWS", 32)
    rng, actual = np.random.default_rng(3), []
    noise_scale = np.repeat([0.02, 0.3, 50], [3000, 30, 30])[:, None]
    vectors = rng.normal(size=15) + noise_scale * rng.normal(
        size=(len(noise_scale), 15)
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    task_metrics = measure_rows_read_by_tasks(
        spark,
        lambda: actual.extend(collect_duplicates(spark, rows, target_recall=1.0)),
        tmp_path,
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    assert [row[1] for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert {row[2] for row in actual[:3000]} == {0}
    assert sum(shuffle_rows for _, shuffle_rows in task_metrics) < 30 * len(rows)


def test_widens_search_margin_when_recall_is_too_low(spark, crowd, monkeypatch):
    monkeypatch.setattr(
        multi_index, "_pairs_at", lambda cosine, sample, rng: (sample, sample)
    )
    rows, expected = crowd
    actual = collect_duplicates(spark, rows, target_recall=0.97)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected)


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    matched_rows = [
        (1, [1, 0], 0),
        (2, [1e200, 1e199], 0),
        (3, [1, 0], 0),
        (3, [1, 0], 0),
    ]
    invalid_vectors = [
        None,
        [0, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
        [1, 0, 0],
    ]
    unmatched_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors, 4)]
    unmatched_rows += [(11, [1, 0], None), (12, [1, 0], None), (13, [1, 0], 1)]
    expected = [(n, 2, 1, n == 1) for n in (1, 2, 3)] + [
        (n, 0, n, True) for n in range(4, 14)
    ]
    assert (
        collect_duplicates(spark, [*matched_rows, *unmatched_rows, (None, [1, 0], 0)])
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicates(spark, []) == []
