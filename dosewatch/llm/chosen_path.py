"""Near-duplicate document detection using a Chosen Path similarity join.

Follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree
node samples 1 / threshold positions of the MinHash signature on average and splits its documents by
their MinHash values at those positions. Two documents at the threshold therefore share one path on
average, while dissimilar ones diverge quickly. Small nodes are compared by brute force, and
independent trees are added until a pair at the threshold is found with the target probability.

Only connected components are needed, so pairs that are already connected skip verification. Each
document is first verified against its best candidate, which connects n near duplicates with about
n exact set comparisons. The remaining cross-component candidates are clustered, and each cluster is
verified once, regardless of how many trees its members collide in. No step materializes all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.llm.arrays import offsets, slice_text_batches
from dosewatch.llm.components import merge_roots, find_connected_components
from dosewatch.llm.shingles import (
    hash_shingles,
    compute_minhash_signature,
    encode_shingles,
)
from dosewatch.llm.tables import unique_column_name, with_group_aggregates
from dosewatch.llm.tiles import Tile, compare_in_tiles
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import materialize, materialize_with_size

# Number of hub documents that serve as best-match candidates in an oversized leaf.
_HUBS = 8
_BLOCK_ROWS = 1024
# When sizing text tiles, a document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 512


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    `recall` is the probability of finding a pair whose Jaccard similarity is exactly `threshold`;
    more similar pairs have higher recall. A node is split while it holds more than `leaf_rows`
    documents, at most `depth` times. Oversized leaves are compared in tiles, never truncated.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    sketch_size: int = 128
    leaf_rows: int = 128
    depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )

    @property
    def min_matches(self) -> int:
        """Matching sketch positions a candidate needs; uses half the false-negative budget."""
        return max(
            1, int(np.searchsorted(self._matches().cumsum(), (1 - self.recall) / 2))
        )

    @property
    def sure_matches(self) -> int:
        """Match count at or above which a candidate is very likely to pass verification."""
        return int(np.searchsorted(self._matches().cumsum(), 0.995))

    @property
    def trees(self) -> int:
        """Minimum number of trees to stay within the other half of the false-negative budget."""
        branches, extra_prob = divmod(1 / self.threshold, 1)
        match_rates = np.linspace(0, 1, self.sketch_size + 1)[self.min_matches :]
        collision_prob = 1.0
        for _ in range(self.depth):
            miss_prob = 1 - match_rates * collision_prob
            collision_prob = 1 - miss_prob**branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        pmf = self._matches()[self.min_matches :]
        return next(
            n
            for n in count(1)
            if pmf @ (1 - collision_prob) ** n <= (1 - self.recall) / 2
        )

    def _matches(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions at the threshold."""
        n, p = self.sketch_size, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def cluster_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows; return `n_shingles`, `component_id` and `kept` per document.

    Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold, as
    verified on the exact shingles. Each component is labelled with its smallest id, and that
    document is kept. Identical sets are deduplicated by a 128-bit digest before building the trees.

    Texts that are null or have no words match nothing; long texts are not truncated. Rows that
    share an id count as one document, using the text with the most shingles. Rows with a null id
    and extra columns are ignored. Empty input returns an empty result.
    """
    return _cluster_documents(docs, join).drop("text_hash", "rows")


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per component, keeping all columns and rows with a null id."""
    id_col, kept_col, hash_col = (
        unique_column_name(docs, name) for name in ("doc", "kept", "text_hash")
    )
    duplicates = _cluster_documents(docs, join).filter("NOT kept OR rows > 1")
    affected = materialize_with_size(
        duplicates.select("doc_id", "kept", "text_hash").toDF(
            id_col, kept_col, hash_col
        )
    )
    same_id = F.expr(f"doc_id = {id_col}")
    unaffected = docs.join(affected.for_join(), same_id, "left_anti")
    if affected.rows.filter(kept_col).isEmpty():
        return unaffected
    is_canonical = same_id & F.expr(f"{kept_col} AND xxhash64(text) = {hash_col}")
    canonical_rows = docs.join(affected.for_join(), is_canonical, "left_semi")
    return unaffected.union(canonical_rows.dropDuplicates(["doc_id"]))


def _cluster_documents(docs: DataFrame, join: ChosenPathConfig) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS id", "xxhash64(text) AS text_hash", "text"
    )
    sketches = materialize(_deduplicate_sketches(_compute_sketches(texts, join)))
    non_empty = sketches.filter("n_shingles > 0")
    aggregates = {"original": ("min", "id"), "equals": ("sum", "1")}
    exact_matches = with_group_aggregates(
        non_empty.select("id", "digest"), ["digest"], "id", aggregates, "equals > 1"
    )
    duplicates = materialize_with_size(
        exact_matches.filter("id != original").select("id", "original")
    ).for_join()
    components = _find_components(
        non_empty.join(duplicates, "id", "left_anti"), texts, join
    )
    with_originals = sketches.join(duplicates, "id", "left").withColumn(
        "original", F.nvl("original", "id")
    )
    clustered = with_originals.join(
        components.toDF("original", "component_id"), "original", "left"
    )
    return clustered.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, original) AS component_id",
        "id = coalesce(component_id, original) AS kept",
        "text_hash",
        "rows",
    )


def _compute_sketches(texts: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Compute each shingle set's size, `digest`, MinHash `tokens` and byte-per-token `sketch`."""
    rng = np.random.default_rng(join.seed)
    multipliers = rng.integers(1 << 32, size=join.sketch_size, dtype=np.uint32) | 1

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = hash_shingles(batch["text"], join.shingle_words)
            signatures = [
                compute_minhash_signature(hashes, multipliers)
                for hashes in shingle_sets
            ]
            bounds = offsets(list(map(len, signatures)))
            columns = {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "tokens": pa.ListArray.from_arrays(
                    bounds, np.concatenate(signatures).view(np.int32)
                ),
                "sketch": [
                    (signature >> 24).astype(np.uint8).tobytes()
                    for signature in signatures
                ],
            }
            yield pa.record_batch(columns)

    base_schema = "id long, text_hash long, n_shingles long"
    return texts.mapInArrow(
        sketch_batches,
        f"{base_schema}, digest binary, tokens array<int>, sketch binary",
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    window = "PARTITION BY id ORDER BY n_shingles, text_hash"
    ranked = sketches.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS rows",
        f"lead(id) OVER ({window}) IS NULL AS is_last",
    )
    return ranked.filter("is_last").drop("is_last")


def _leaves(sketches: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Build all trees at once; return (`node`, `id`, `size`) for leaves with at least two documents.

    Computing node sizes requires a shuffle, so oversized nodes descend more levels in each round.
    """
    branches, extra_prob = divmod(1 / join.threshold, 1)
    fanout_sql = (
        f"{branches:.0f} + int(pmod(xxhash64(node), 1000000) < {extra_prob * 1e6:.0f})"
    )
    token_sql = f"tokens[int(pmod(xxhash64(node, branch), {join.sketch_size}))]"
    roots_sql = ", ".join(
        f"xxhash64({join.seed}L, {tree})" for tree in range(join.trees)
    )
    frontier = sketches.selectExpr("id", "tokens", f"array({roots_sql}) AS nodes")
    leaves = []
    depth = 0
    for stride in count(1):
        members = frontier.selectExpr("id", "tokens", "explode(nodes) AS node")
        for _ in range(min(stride, join.depth - depth)):
            members = members.selectExpr(
                "*", f"explode(sequence(1, {fanout_sql})) AS branch"
            )
            members = members.selectExpr(
                "id", "tokens", f"xxhash64(node, branch, {token_sql}) AS node"
            )
            depth += 1
        members = members.drop("tokens")
        aggregates = {"size": ("sum", "1")}
        level = materialize(
            with_group_aggregates(members, ["node"], "id", aggregates, "size > 1")
        )
        should_split = F.expr(f"size > {join.leaf_rows} AND {depth < join.depth}")
        leaves.append(level.filter(~should_split))
        if level.filter(should_split).isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        oversized = materialize_with_size(
            level.filter(should_split)
            .groupBy("id")
            .agg(F.expr("array_agg(node) AS nodes"))
        )
        frontier = sketches.select("id", "tokens").join(oversized.for_join(), "id")


def _find_components(
    sketches: DataFrame, texts: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return (`id`, `component_id`) for the distinct shingle sets connected to a smaller id."""
    leaves = _leaves(sketches, join)
    best_matches = materialize(_find_best_matches(leaves, sketches, join))
    # A document with no candidate after a full comparison of all its leaves can be pruned.
    active_ids = best_matches.select("id").union(
        leaves.filter(f"size > {join.leaf_rows}").select("id")
    )
    active_docs = sketches.join(active_ids.distinct(), "id").select(
        "id", "text_hash", "n_shingles"
    )
    active_docs = materialize_with_size(active_docs).for_join()
    texts = texts.join(active_docs, ["id", "text_hash"], "left_semi")
    texts = materialize(
        texts.selectExpr("id", "binary(text) AS text").dropDuplicates(["id"])
    )

    roles = _build_star_groups(best_matches).selectExpr(
        "*", "id != node AS asks", "id = node AS offers"
    )
    components = find_connected_components(
        _confirm(roles.join(active_docs, "id"), texts, join)
    )
    roles = _assign_cross_component_roles(
        leaves.join(active_docs, "id", "left_semi"), components.for_join()
    )
    forest = _compare_sketches(
        roles, sketches, join, _build_candidate_forest, "id long, root long"
    )
    candidate_clusters = find_connected_components(materialize(forest))
    if candidate_clusters.count:
        roles = _assign_cross_component_roles(
            _build_star_groups(candidate_clusters.rows), components.for_join()
        )
        edges = _confirm(roles.join(active_docs, "id"), texts, join)
        components = find_connected_components(components.rows.union(edges))
    return components.for_join()


def _find_best_matches(
    leaves: DataFrame, sketches: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return the best candidate for each `id` that has one.

    High-confidence candidates are ranked by the total size of their leaves (`company`), so a whole
    cluster selects its central document. Oversized leaves only consider the top `_HUBS` by that size.
    """
    members = leaves.selectExpr(
        "node",
        "id",
        "id AS component",
        "sum(size) OVER (PARTITION BY id) AS company",
        "true AS asks",
        f"size <= {join.leaf_rows} AS offers",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY company DESC, id) AS place"
    )
    hubs = (
        members.filter("NOT offers")
        .selectExpr("*", rank_sql)
        .filter(f"place <= {_HUBS}")
    )
    roles = materialize(
        members.union(hubs.selectExpr(*members.columns[:-2], "false", "true"))
    )
    schema = "id long, matches long, company long, partner long"
    candidates = _compare_sketches(roles, sketches, join, _find_best_candidates, schema)
    return candidates.groupBy("id").agg(
        F.expr("max((matches, company, partner)).partner AS partner")
    )


def _build_star_groups(stars: DataFrame) -> DataFrame:
    """Convert (id, centre) pairs to (`id`, `node`) groups, adding each centre to its own group."""
    members = stars.toDF("id", "node")
    return members.union(members.selectExpr("node AS id", "node").distinct())


def _assign_cross_component_roles(
    groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign comparison roles in groups that span multiple components.

    Rows outside the largest component are queries (`asks`); all rows are candidates (`offers`).
    """
    members = groups.join(components, "id", "left").selectExpr(
        "node", "id", "coalesce(component_id, id) AS component"
    )
    component_sizes = members.groupBy("node", "component").count()
    node_stats = component_sizes.groupBy("node").agg(
        *exprs("max((count, component)).component AS largest", "count(*) AS components")
    )
    mixed_nodes = materialize_with_size(
        node_stats.filter("components > 1").drop("components")
    )
    return lookup_join(members, mixed_nodes, ["node"]).selectExpr(
        "node", "id", "component", "component != largest AS asks", "true AS offers"
    )


def _compare_sketches(
    roles: DataFrame,
    sketches: DataFrame,
    join: ChosenPathConfig,
    compare: Callable,
    schema: str,
) -> DataFrame:
    sketch_type = np.dtype((np.uint8, join.sketch_size))
    return compare_in_tiles(
        roles,
        ["node"],
        _BLOCK_ROWS,
        partial(compare, range(join.min_matches, join.sure_matches)),
        schema,
        {
            "sketch": lambda column: np.frombuffer(
                b"".join(column.to_pylist()), sketch_type
            )
        },
        payload=sketches.select("id", "sketch"),
    )


def _matches(doubtful: range, tile: Tile) -> np.ndarray:
    """Count matching sketch positions for each pair of query and candidate rows.

    Counts are capped at `doubtful.stop`. Pairs below `doubtful.start` or in the same component get 0.
    """
    query_mask = tile["asks"]
    candidate_mask = tile["offers"]
    component = tile["component"]
    candidate_sketches = tile["sketch"][candidate_mask]
    chunks = np.array_split(
        tile["sketch"][query_mask, None], query_mask.sum() // 128 + 1
    )
    match_counts = np.concatenate(
        [(chunk == candidate_sketches).sum(axis=2, dtype=np.int16) for chunk in chunks]
    )
    is_candidate_pair = (match_counts >= doubtful.start) & (
        component[query_mask, None] != component[candidate_mask]
    )
    return np.minimum(match_counts, doubtful.stop) * is_candidate_pair


def _find_best_candidates(doubtful: range, tile: Tile) -> tuple | None:
    matches = _matches(doubtful, tile)
    if not matches.any():
        return None
    candidate_ids = tile["id"][tile["offers"]]
    leaf_totals = tile["company"][tile["offers"]]
    priority_order = np.lexsort((candidate_ids, leaf_totals))[::-1]
    has_match = matches.any(axis=1)
    best = priority_order[matches[has_match][:, priority_order].argmax(axis=1)]
    return (
        tile["id"][tile["asks"]][has_match],
        matches[has_match, best],
        leaf_totals[best],
        candidate_ids[best],
    )


def _build_candidate_forest(doubtful: range, tile: Tile) -> tuple:
    query_idx, candidate_idx = np.nonzero(_matches(doubtful, tile))
    endpoints = (
        np.flatnonzero(tile["asks"])[query_idx],
        np.flatnonzero(tile["offers"])[candidate_idx],
    )
    return _roots_to_edges(
        tile["id"], merge_roots(np.arange(len(tile["id"])), *endpoints)
    )


def _confirm(roles: DataFrame, texts: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Return a spanning forest of each `node`'s candidate pairs that pass the exact Jaccard check."""
    threshold = Fraction(join.threshold).limit_denominator()
    compare = partial(_build_verified_forest, threshold, join.shingle_words)
    weight_sql = f"1 + n_shingles DIV {_SHINGLES_PER_ROW}"
    schema = "id long, root long"
    edges = compare_in_tiles(
        roles, ["node"], _BLOCK_ROWS, compare, schema, {}, texts, weight_sql
    )
    return materialize(edges)


def _build_verified_forest(threshold: Fraction, width: int, tile: Tile) -> tuple:
    shingle_sets = encode_shingles(
        pa.array(tile["text"], pa.binary()).view(pa.string()), width
    )
    sizes = np.array(list(map(len, shingle_sets)))
    candidates = np.flatnonzero(tile["offers"])
    candidate_shingles = np.concatenate([shingle_sets[row] for row in candidates])
    starts = offsets(sizes[candidates])[:-1]
    in_query = np.zeros(max(codes[-1] for codes in shingle_sets) + 1, bool)
    roots = np.arange(len(shingle_sets))
    for row in np.flatnonzero(tile["asks"]):
        in_query[shingle_sets[row]] = True
        intersection_sizes = np.add.reduceat(
            in_query[candidate_shingles], starts, dtype=np.int64
        )
        in_query[shingle_sets[row]] = False
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        verified = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        roots = merge_roots(roots, np.full(len(verified), row), verified)
    return _roots_to_edges(tile["id"], roots)


def _roots_to_edges(
    ids: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_other_root = ids != ids[roots]
    return ids[has_other_root], ids[roots[has_other_root]]
