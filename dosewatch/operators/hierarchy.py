"""Compute the transitive closure of a parent-child table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return all (`node`, `ancestor`) pairs, including each node as its own ancestor.

    Expects one row per `node` with its `parent`. Traversal stops at a null or unknown parent, or on
    a cycle. Each iteration appends the next node's path to the current one (pointer jumping), so a
    depth of d takes log2(d) iterations.
    """
    paths = edges.selectExpr("node", "array(node) AS path", "parent AS next")
    while True:
        next_paths = paths.selectExpr(
            "node AS next", "path AS further", "next AS beyond"
        )
        paths = materialize(
            lookup_join(paths, next_paths, ["next"], "left")
            .selectExpr(
                "node", "array_union(path, nvl(further, array())) AS path", "beyond"
            )
            .selectExpr(
                "node", "path", "IF(array_contains(path, beyond), NULL, beyond) AS next"
            )
        )
        if paths.filter("next IS NOT NULL").isEmpty():
            return paths.selectExpr("node", "explode(path) AS ancestor")
