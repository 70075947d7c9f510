"""Find near-duplicate embeddings with a self-join over an inverted multi-index.

Each vector is indexed in its nearest cell of a product grid and probes further cells in order of
distance, up to a margin tuned to the target recall. Candidates in the probed cells are verified by
exact cosine similarity. Each pair is compared once, from the lower of its two cells. Tasks return
counts and a spanning forest, so a group of n near-duplicates does not produce n * n rows. Links
within a large, dense cluster are counted from its size, without pairwise comparison.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.llm.arrays import as_matrix, run_bounds
from dosewatch.llm.cliques import NO_CLIQUE, Cliques
from dosewatch.llm.components import merge_roots, find_connected_components
from dosewatch.llm.product_grid import ProductGrid
from dosewatch.llm.tables import with_group_aggregates
from dosewatch.llm.tiles import Tile, compare_in_tiles
from dosewatch.llm.vectors import (
    rescale_vectors,
    sample_vectors,
    l2_normalize,
    filter_valid_vectors,
)
from dosewatch.sources.scratch import SizedTable, materialize, materialize_with_size

log = logging.getLogger(__name__)

_BLOCK_ROWS = 1024
_ROWS_PER_CELL = 64
_MIN_SAMPLES_PER_CODEWORD = 16
_SIMULATED_PAIRS = 8192
# Upper bound on the squared distance from a unit vector to any cell.
_FULL_GRID_MARGIN = 8.0


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    within: str | None = None,
    target_recall: float = 0.999,
    sample_rows: int = 16_384,
    measured_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group the vectors of (`vec_id`, `embedding`) into connected components of near-duplicates.

    Returns one row per id with `n_links`, `component_id`, `kept` and `measured_recall`.

    Vectors are linked if their double-precision cosine similarity is at least `threshold` and they
    match on the `within` column, if given. A component is identified by its smallest id, and that
    vector is kept. The codebooks are trained on at most `sample_rows` vectors; all are indexed.

    The initial margin achieves `target_recall` on simulated pairs exactly at the threshold. Up to
    `measured_rows` vectors are then compared with all rows as ground truth, and the margin is
    widened until at least `target_recall` of their links are found.

    A vector has no links if it is null, zero, non-finite or of an unexpected dimension, or if its
    `within` value is null. Identical vectors are linked, and only one of them is indexed. For
    duplicate ids, the greatest vector is used. Rows with a null id and other columns are ignored.
    """
    group_sql = f"`{within}`" if within else "0"
    valid = filter_valid_vectors(
        embeddings.filter(f"{group_sql} IS NOT NULL"), f"string({group_sql}) AS label"
    )
    vectors = _with_canonical_ids(valid.rows)
    canonical = materialize_with_size(
        vectors.filter("id = original").select("id", "vector", "label", "weight")
    )
    links, recall = _find_links(
        canonical, threshold, target_recall, sample_rows, measured_rows, seed
    )

    forest = links.filter("id != root").select("id", "root")
    components = (
        find_connected_components(forest).for_join().toDF("original", "component_id")
    )
    link_counts = (
        links.groupBy("id").agg(F.expr("sum(links) AS links")).toDF("original", "links")
    )
    results = vectors.join(link_counts, "original", "left").join(
        components, "original", "left"
    )
    ids = (
        embeddings.selectExpr("bigint(vec_id) AS id")
        .filter("id IS NOT NULL")
        .distinct()
    )
    return ids.join(results, "id", "left").selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) + coalesce(weight - 1, 0) AS n_links",
        "coalesce(component_id, original, id) AS component_id",
        "id = coalesce(component_id, original, id) AS kept",
        f"{recall}D AS measured_recall",
    )


def _with_canonical_ids(vectors: DataFrame) -> DataFrame:
    """Add the smallest id (`original`) and row count (`weight`) of each (label, vector) group."""
    # The second hash is salted, giving a 128-bit fingerprint in total.
    hashed = vectors.selectExpr(
        "*", "xxhash64(vector) AS first", "xxhash64(1, vector) AS second"
    )
    aggregates = {"original": ("min", "id"), "weight": ("sum", "1")}
    keys = ["label", "first", "second"]
    annotated = with_group_aggregates(
        hashed, keys, "id", aggregates, "weight > 1", "left"
    )
    return annotated.selectExpr(
        "id",
        "vector",
        "label",
        "nvl(original, id) AS original",
        "nvl(weight, 1) AS weight",
    )


def _find_links(
    vectors: SizedTable,
    threshold: float,
    target: float,
    sample_rows: int,
    measured_rows: int,
    seed: int,
) -> tuple[DataFrame, float]:
    """Return rows of (`id`, partial `links` count, connected `root`) and the measured recall."""
    if not vectors.count:
        return vectors.rows.selectExpr("id", "id AS links", "id AS root"), 1.0
    rng = np.random.default_rng(seed)
    sample = l2_normalize(sample_vectors(vectors, sample_rows, seed)["vector"])
    cliques = Cliques.fit(sample, threshold, rng)
    # Downsample cliques, or they would attract many codewords and each member would probe them all.
    sample = cliques.thinned(sample)
    (max_group_size,) = (
        vectors.rows.groupBy("label").count().selectExpr("max(count)").first()
    )
    grid_size = min(
        math.sqrt(max_group_size / _ROWS_PER_CELL),
        len(sample) / _MIN_SAMPLES_PER_CODEWORD,
    )
    grid = ProductGrid.fit(sample, math.ceil(grid_size), rng)
    margin = np.quantile(
        grid.margins_needed(*_pairs_at(threshold, sample, rng)), target
    )

    ground_truth = materialize_with_size(
        _count_exact_links(vectors, threshold, measured_rows, seed + 1)
    )
    (expected,) = ground_truth.rows.selectExpr("sum(links)").first()
    while True:
        probes = _assign_probes(vectors.rows, grid, cliques, margin)
        verified = _verify_candidates(probes, vectors.rows, grid.size, threshold)
        links = materialize(verified.union(_links_within_cliques(probes)))
        (found,) = (
            links.join(ground_truth.for_join(), "id", "left_semi")
            .selectExpr("sum(links)")
            .first()
        )
        recall = (found or 0) / expected if expected else 1.0
        log.info(
            "Margin %.3f on %d cells gives a recall of %.4f",
            margin,
            grid.size**2,
            recall,
        )
        if recall >= target or margin >= _FULL_GRID_MARGIN:
            return links, recall
        margin = 2 * margin + 0.01


def _pairs_at(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate pairs at this cosine by rotating sampled vectors along directions in the data."""
    anchors, head, tail = sample[rng.integers(len(sample), size=(3, _SIMULATED_PAIRS))]
    directions = head - tail + 1e-6 * rng.standard_normal(anchors.shape)
    orthogonal = l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _count_exact_links(
    vectors: SizedTable, threshold: float, limit: int, seed: int
) -> DataFrame:
    """Count the `links` per id for a bounded sample by brute-force comparison with all rows."""
    sample = sample_vectors(vectors, limit, seed)
    queries = rescale_vectors(sample["vector"])

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(queries), np.int64)
        for batch in batches:
            ids, labels, weights = (
                np.asarray(batch[name]) for name in ("id", "label", "weight")
            )
            rows = rescale_vectors(as_matrix(batch["vector"]))
            for label in set(sample["label"]) & set(labels):
                query_mask = sample["label"] == label
                row_mask = labels == label
                linked = (
                    _cosine_similarities(queries[query_mask], rows[row_mask])
                    >= threshold
                )
                links[query_mask] += (
                    linked & (sample["id"][query_mask, None] != ids[row_mask])
                ) @ weights[row_mask]
        yield pa.record_batch({"id": sample["id"], "links": links}).filter(links > 0)

    partial_counts = vectors.rows.mapInArrow(count_links, "id long, links long")
    return partial_counts.groupBy("id").agg(*exprs("sum(links) AS links"))


def _assign_probes(
    vectors: DataFrame, grid: ProductGrid, cliques: Cliques, margin: float
) -> DataFrame:
    """Return one row per `id` and probed `grid_row`, with the `columns` to probe in that row.

    `home` is the cell the vector is indexed in, and `is_resident` flags the row containing it.
    """

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(_BLOCK_ROWS):
                unit_vectors = l2_normalize(as_matrix(batch["vector"]))
                vector_indices, cell = grid.nearest_cells(unit_vectors, margin)
                home_cells = cell[: len(batch)]
                order = np.lexsort((cell, vector_indices))
                order = order[cell[order] >= home_cells[vector_indices[order]]]
                vector_indices, (row, column) = vector_indices[order], np.divmod(
                    cell[order], grid.size
                )
                bounds = run_bounds(vector_indices, row)
                vector_indices, row = vector_indices[bounds[:-1]], row[bounds[:-1]]
                columns = {
                    **{
                        name: batch[name].take(vector_indices)
                        for name in ("id", "label", "weight")
                    },
                    "clique": cliques.of(unit_vectors)[vector_indices],
                    "grid_row": row,
                    "columns": pa.ListArray.from_arrays(
                        bounds, column.astype(np.int32)
                    ),
                    "home": home_cells[vector_indices],
                }
                yield pa.record_batch(columns)

    vector_fields = "id long, label string, weight long, clique long"
    schema = f"{vector_fields}, grid_row long, columns array<int>, home long"
    probes = materialize(vectors.mapInArrow(generate_probes, schema))
    return probes.selectExpr("*", f"home DIV {grid.size} = grid_row AS is_resident")


def _links_within_cliques(probes: DataFrame) -> DataFrame:
    members = probes.filter(f"is_resident AND clique != {NO_CLIQUE}")
    aggregates = {"members": ("sum", "weight"), "root": ("min", "id")}
    annotated = with_group_aggregates(
        members, ["label", "clique"], "id", aggregates, "members > 1"
    )
    return annotated.selectExpr("id", "members - weight AS links", "root")


def _assign_comparison_roles(probes: DataFrame) -> DataFrame:
    """Flag each probe as a query (`asks`), a candidate (`offers`) or both.

    Members of a grid row's largest clique are never compared with each other. They query in a
    separate group (`apart`), whose only candidates are the row's indexed vectors outside the clique.
    """
    members = probes.filter(f"is_resident AND clique != {NO_CLIQUE}")
    largest_cliques = members.groupBy("label", "grid_row").agg(
        F.expr("mode(clique, true) AS largest")
    )
    exploded = probes.join(
        materialize_with_size(largest_cliques).for_join(), ["label", "grid_row"], "left"
    ).selectExpr(
        *probes.columns,
        "clique <=> largest AS is_member",
        "explode(IF(largest IS NULL, array(false), array(false, true))) AS apart",
    )
    roles = exploded.selectExpr(
        "*",
        "apart = is_member AS asks",
        "is_resident AND NOT (apart AND is_member) AS offers",
    )
    return roles.filter("asks OR offers").drop("is_member", "is_resident")


def _verify_candidates(
    probes: DataFrame, vectors: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Verify candidate pairs, shuffling each vector once per grid row rather than once per cell."""
    return compare_in_tiles(
        _assign_comparison_roles(probes),
        ["label", "grid_row", "apart"],
        _BLOCK_ROWS,
        partial(_links_in_tile, size, threshold),
        "id long, links long, root long",
        {"vector": lambda column: rescale_vectors(as_matrix(column))},
        payload=vectors.select("id", "vector"),
    )


def _links_in_tile(size: int, threshold: float, tile: Tile) -> tuple:
    ids, vectors, home_cells, weights = (
        tile[name] for name in ("id", "vector", "home", "weight")
    )
    query_indices = np.flatnonzero(tile["asks"])
    cliques = tile["clique"]
    probe_queries = np.repeat(
        query_indices, list(map(len, tile["columns"][query_indices]))
    )
    probe_columns = np.concatenate(tile["columns"][query_indices])
    home_columns = np.where(tile["offers"], home_cells % size, -1)
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for column in np.intersect1d(probe_columns, home_columns):
        queries = probe_queries[probe_columns == column]
        candidates = np.flatnonzero(home_columns == column)
        linked = (
            _cosine_similarities(vectors[queries], vectors[candidates]) >= threshold
        )
        linked &= (home_cells[queries, None] != home_cells[candidates[0]]) | (
            ids[queries, None] < ids[candidates]
        )
        linked &= (cliques[queries, None] != cliques[candidates]) | (
            cliques[candidates] == NO_CLIQUE
        )
        if linked.any():
            links[queries] += linked @ weights[candidates]
            links[candidates] += weights[queries] @ linked
            query_pos, candidate_pos = np.nonzero(linked)
            roots = merge_roots(roots, queries[query_pos], candidates[candidate_pos])
    return ids[links > 0], links[links > 0], ids[roots[links > 0]]


def _cosine_similarities(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    norms = (np.linalg.norm(matrix, axis=1) for matrix in (first, second))
    return first @ second.T / np.multiply.outer(*norms)
