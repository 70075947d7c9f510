"""Pairwise co-occurrence counts and frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.sources.scratch import materialize, materialize_with_size

ITEMS_PER_TILE = 64


def count_pairs(baskets: DataFrame, tile_items: int = ITEMS_PER_TILE) -> DataFrame:
    """Count the baskets containing each pair `item_a` < `item_b`, as the column `together`.

    `items` must be a sorted array without duplicates. Each basket's pair matrix is split into
    square tiles, which are shuffled and merged when identical before any pairs are counted. This
    spreads a very large basket across many tasks, and only per-pair counts are shuffled afterwards.
    """
    tiles = (
        baskets.filter("size(items) > 1")
        .selectExpr(
            "items", f"explode(sequence(1, size(items), {tile_items})) AS row_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(row_start, size(items), {tile_items})) AS column_start",
        )
        .groupBy(
            F.expr(f"slice(items, row_start, {tile_items}) AS rows"),
            F.expr(f"slice(items, column_start, {tile_items}) AS columns"),
        )
        .count()
    )
    return (
        tiles.selectExpr("explode(rows) AS item_a", "columns", "count")
        .selectExpr("item_a", "explode(columns) AS item_b", "count")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(count) AS together"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Find every `itemset` that at least `min_support_count` owners have within a single basket.

    `baskets` has an `owner` and a sorted array of distinct `items`. Support counts distinct owners
    rather than baskets, so FP-growth does not apply. As in Apriori, itemsets grow by one item per
    pass, and only frequent ones are extended.
    """
    empty_itemsets = baskets.selectExpr(
        "owner", "slice(items, 1, 0) AS itemset", "items AS rest"
    )
    candidates = _extend_itemsets(empty_itemsets)
    levels = []
    while True:
        support_counts = candidates.groupBy("itemset").agg(
            F.expr("count(DISTINCT owner) AS holders")
        )
        frequent = materialize_with_size(
            support_counts.filter(f"holders >= {min_support_count}")
        )
        levels.append(frequent.rows)
        candidates = _extend_itemsets(
            lookup_join(candidates, frequent, ["itemset"], "left_semi")
        )
        if candidates.isEmpty():
            return union_all(levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each remaining item in its basket, then deduplicate."""
    exploded = candidates.selectExpr("*", "posexplode(rest) AS (taken, item)")
    extended = exploded.selectExpr(
        "owner",
        "array_append(itemset, item) AS itemset",
        "slice(rest, taken + 2, size(rest)) AS rest",
    )
    return materialize(extended.distinct())
