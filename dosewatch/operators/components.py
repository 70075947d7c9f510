"""Find connected components of records linked by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each iteration merges every vertex into its lowest-hash neighbour. The graph
shrinks by a constant factor each time, so even a long chain takes O(log n) iterations.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import SizedTable, materialize, materialize_with_size


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked node's `component` and `component_size`, given (`node`, `link`) rows.

    Nodes that share a non-null link are connected, and each component is identified by its
    smallest node. Isolated nodes are omitted.
    """
    edges = materialize(_build_star_edges(links))
    parent_maps = []
    while True:
        parent_map = materialize_with_size(
            _find_min_hash_neighbours(edges, seed=len(parent_maps))
        )
        parent_maps.append(parent_map)
        edges = materialize(_contract_edges(edges, parent_map))
        if edges.isEmpty():
            break
    roots = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        roots = materialize_with_size(
            _relabel_vertices(parent_map.rows, "parent", roots)
        )
    components = roots.rows.groupBy("parent").agg(
        *exprs("min(node) AS component", "count(*) AS component_size")
    )
    return lookup_join(roots.rows, components, ["parent"]).drop("parent")


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect nodes that share a link to one hub node, using n - 1 edges instead of all pairs."""
    links = links.filter("link IS NOT NULL")
    hubs = links.groupBy("link").agg(*exprs("min(node) AS hub", "count(*) AS nodes"))
    spokes = lookup_join(links, hubs.filter("nodes > 1"), ["link"]).filter(
        "node != hub"
    )
    return spokes.selectExpr("hub AS low", "node AS high")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidate_expr = (
        f"IF(xxhash64({seed}, low) < xxhash64({seed}, high), low, high) AS candidate"
    )
    candidates = edges.selectExpr("explode(array(low, high)) AS node", candidate_expr)
    return candidates.groupBy("node").agg(
        F.expr(
            f"min(struct(xxhash64({seed}, candidate), candidate)).candidate AS parent"
        )
    )


def _contract_edges(edges: DataFrame, parent_map: SizedTable) -> DataFrame:
    relabelled = _relabel_vertices(
        _relabel_vertices(edges, "low", parent_map), "high", parent_map
    ).filter("low != high")
    return relabelled.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    ).distinct()


def _relabel_vertices(df: DataFrame, column: str, parent_map: SizedTable) -> DataFrame:
    """Replace each vertex in `column` with its parent from `parent_map`, if it has one."""
    targets = parent_map.rows.selectExpr(f"node AS {column}", "parent AS _target")
    joined = lookup_join(df, replace(parent_map, rows=targets), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
