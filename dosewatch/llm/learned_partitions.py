"""Approximate maximum inner product search over learned partitions.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search"
(2020). The k-NN graph of a sample is split into balanced partitions, and a small classifier learns
to extend them to the whole space. It assigns each row to a partition and routes each query to its
most likely partitions, whose rows are then ranked exactly. The number of probes is calibrated by
measuring recall against brute force.

Rows with a null id, or a vector that is null, zero, non-finite or of the wrong dimension, are
excluded from both queries and candidates. For duplicate ids, the greatest vector is used. Extra
columns are ignored, and the result is empty if either input is empty.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosewatch.llm.arrays import as_matrix, rank_in_run
from dosewatch.llm.routing import Router, partition_graph, fit_router
from dosewatch.llm.tables import sample_by_hash
from dosewatch.llm.tiles import Tile, compare_in_tiles
from dosewatch.llm.vectors import sample_vectors, filter_valid_vectors
from dosewatch.sources.scratch import SizedTable, materialize, materialize_with_size

log = logging.getLogger(__name__)

_BLOCK_ROWS = 1536
_QUERY_BATCH_SIZE = 512
_MIN_SAMPLES_PER_PARTITION = 16


@dataclass(frozen=True)
class PartitionIndex:
    """The indexed `rows` (`id`, `vector`, `partition`), their `router` and the partition `sizes`."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    partitions: int | None = None,
    sample_rows: int = 8192,
    graph_degree: int = 10,
    seed: int = 0,
) -> PartitionIndex:
    """Index all (`vec_id`, `embedding`) rows, training on at most `sample_rows` of them.

    Each probe shuffles a copy of the query, which costs far more than an inner product, so
    `partitions` defaults to twice the cube root of the row count rather than its square root. It is
    capped so that there are at least 16 sampled rows per partition.
    """
    vectors = filter_valid_vectors(embeddings)
    sample = materialize_with_size(
        sample_by_hash(vectors.rows, sample_rows, "id", seed, vectors.count)
    )
    target_partitions = partitions or round(2 * vectors.count ** (1 / 3))
    partitions = max(
        1, min(target_partitions, sample.count // _MIN_SAMPLES_PER_PARTITION)
    )
    router = _train_router(sample, partitions, graph_degree, seed)

    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = router.logits(as_matrix(batch["vector"])).argmax(axis=1)
            yield batch.append_column("partition", pa.array(partition_ids))

    rows = materialize(
        vectors.rows.mapInArrow(assign_partitions, _schema_with_partition(vectors.rows))
    )
    sizes = np.zeros(partitions, np.int64)
    for partition, size in rows.groupBy("partition").count().collect():
        sizes[partition] = size
    return PartitionIndex(rows, router, sizes)


def find_nearest_neighbours(
    index: PartitionIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    calibration_size: int = 256,
    seed: int = 1,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    Returns (`query_id`, 1-based `rank`, `vec_id`, `score`, `measured_recall`). The score is the
    double-precision inner product, with ties broken by the smaller id. A query gets fewer than `k`
    rows only if the index has no more. Up to `calibration_size` queries are also searched by brute
    force; all queries probe the fewest partitions that achieve `target_recall` on that sample.
    """
    valid_queries = filter_valid_vectors(queries, dimension=len(index.router.weights))
    sample = materialize_with_size(
        sample_by_hash(
            valid_queries.rows, calibration_size, "id", seed, valid_queries.count
        )
    )
    recalls = _recall_by_probes(index, sample, k)
    n_probes = int(np.searchsorted(recalls, min(target_recall, recalls[-1]))) + 1
    recall = float(recalls[n_probes - 1])
    log.info(
        "Probing %d of %d partitions, for a recall of %.3f",
        n_probes,
        len(recalls),
        recall,
    )
    neighbours = _top_k_in_partitions(
        index.rows, _route_queries(valid_queries.rows, index, n_probes, k), k
    )
    return neighbours.withColumn("measured_recall", F.lit(recall))


def _train_router(
    sample: SizedTable, partitions: int, degree: int, seed: int
) -> Router:
    ids, vectors = sample_vectors(sample, sample.count, seed).values()
    if partitions == 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    edges = _exact_top_k(sample.rows, sample.rows, degree).toArrow()
    edges = edges.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    neighbours = np.searchsorted(ids, edges["vec_id"].to_numpy()).reshape(len(ids), -1)
    rng = np.random.default_rng(seed)
    labels = partition_graph(vectors, neighbours, partitions, rng)
    return fit_router(
        vectors, np.column_stack([labels, labels[neighbours]]), partitions, rng
    )


def _recall_by_probes(index: PartitionIndex, sample: SizedTable, k: int) -> np.ndarray:
    """Measure recall on the sampled queries when probing their top 1, 2, ... partitions."""
    ground_truth = materialize_with_size(
        _exact_top_k(index.rows, sample.rows, k).selectExpr("query_id", "vec_id AS id")
    )
    if not ground_truth.count:
        return np.ones(len(index.sizes))
    neighbours = (
        index.rows.join(ground_truth.for_join(), "id")
        .select("query_id", "partition")
        .toArrow()
    )
    ids, vectors = sample_vectors(sample, sample.count, 0).values()
    probe_ranks = np.argsort(index.router.likeliest_first(vectors), axis=1)
    hit_ranks = probe_ranks[
        np.searchsorted(ids, neighbours["query_id"]), neighbours["partition"].to_numpy()
    ]
    return np.bincount(hit_ranks, minlength=len(index.sizes)).cumsum() / len(hit_ranks)


def _route_queries(
    queries: DataFrame, index: PartitionIndex, n_probes: int, k: int
) -> DataFrame:
    """Replicate each query to its top `n_probes` partitions, or more until they exceed `k` rows."""
    router, sizes = index.router, index.sizes

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                _QUERY_BATCH_SIZE
            ):
                probe_order = router.likeliest_first(as_matrix(batch["vector"]))
                preceding_rows = sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
                query_idx, probe_idx = np.nonzero(
                    (np.arange(len(sizes)) < n_probes) | (preceding_rows <= k)
                )
                yield batch.take(query_idx).append_column(
                    "partition", pa.array(probe_order[query_idx, probe_idx])
                )

    return queries.mapInArrow(route_batches, _schema_with_partition(queries))


def _exact_top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact top `k` for a bounded set of queries by blockwise brute-force search."""
    return _top_k_in_partitions(
        *(df.withColumn("partition", F.lit(0)) for df in (candidates, queries)), k
    )


def _top_k_in_partitions(
    candidates: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return each query's top `k` candidates across the partitions it was routed to."""
    combined = candidates.selectExpr("*", "false AS asks").union(
        queries.selectExpr("*", "true AS asks")
    )
    scored_pairs = compare_in_tiles(
        combined.selectExpr("*", "NOT asks AS offers"),
        ["partition"],
        _BLOCK_ROWS,
        partial(_top_k_in_tile, k),
        "query_id long, vec_id long, score double",
        {"vector": as_matrix},
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scored_pairs.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _top_k_in_tile(k: int, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist candidates with one matrix product, then rescore them one dimension at a time.

    Rounding error in a matrix product varies by position. Summing in a fixed order gives identical
    vectors identical scores in every tile, so ties are broken deterministically by id.
    """
    query_ids = tile["id"][tile["asks"]]
    queries = tile["vector"][tile["asks"]]
    candidate_ids = tile["id"][tile["offers"]]
    candidates = tile["vector"][tile["offers"]]
    approx_scores = queries @ candidates.T
    # Shortlist k + 1 candidates, since a query may match itself.
    cutoff_idx = max(len(candidates) - k - 1, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    min_scores = (
        np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    )
    query_idx, candidate_idx = np.nonzero(~(approx_scores < min_scores[:, None]))
    is_not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
    query_idx = query_idx[is_not_self]
    candidate_idx = candidate_idx[is_not_self]
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(queries.T, candidates.T):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    top_k = order[rank_in_run(query_idx[order]) < k]
    return (
        query_ids[query_idx[top_k]],
        candidate_ids[candidate_idx[top_k]],
        scores[top_k],
    )


def _schema_with_partition(df: DataFrame) -> StructType:
    return df.schema.toNullable().add("partition", "long")
