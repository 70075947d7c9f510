"""Connected components of a graph of duplicates.

Each task first contracts its local edges into stars. Components that span tasks are then merged
by hooking and pointer jumping (Liu and Tarjan, "Simple concurrent labeling algorithms for
connected components", 2019). Duplicate graphs are nearly stars, so they converge in few iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.sources.scratch import SizedTable, materialize_with_size

_LINKS_PER_TASK = 1_000_000
# Arrow batches contracted at once: twice `_LINKS_PER_TASK` rows at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def find_connected_components(links: DataFrame) -> SizedTable:
    """Compute (`id`, `component_id`) from a two-column edge list.

    `component_id` is the smallest id in the component; that id's own row is omitted. `links` is
    read twice, so it should be materialized.
    """
    # Contracting before the first shuffle leaves even a high-degree vertex with one edge per task.
    links = links.coalesce(links.count() // _LINKS_PER_TASK + 1)
    while True:
        stars = materialize_with_size(
            links.mapInArrow(_contract_to_stars, "id long, component_id long")
        )
        forest = stars.rows.toDF("id", "parent")
        if _has_converged(forest):
            return stars
        min_parents = forest.groupBy("id").agg(F.expr("min(parent) AS best"))
        hooks = (
            forest.join(min_parents, "id")
            .filter("parent != best")
            .select("parent", "best")
            .distinct()
        )
        grandparents = min_parents.toDF("best", "above")
        jumps = min_parents.join(grandparents, "best", "left").selectExpr(
            "id", "coalesce(above, best) AS parent"
        )
        links = jumps.union(hooks).repartition("id")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into `roots`, which maps each index to the smallest index in its component."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        parents = ids[merge_roots(np.arange(len(ids)), *np.split(indices, 2))]
        yield pa.record_batch({"id": ids, "component_id": parents}).filter(
            ids != parents
        )


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no id has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr("stack(2, id, true, parent, false) AS (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        *exprs("any(is_child) AS is_child", "count(*) AS links")
    )
    return degrees.filter("is_child AND links > 1").isEmpty()
