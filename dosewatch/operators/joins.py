"""Equi-joins that handle key skew on one side.

Joins on a unique key or to a curated list do not need these helpers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dosewatch.operators.skew import SALT, detect_skew
from dosewatch.sources.scratch import SizedTable, materialize_with_size


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, broadcasting it when possible.

    The lookup is materialized once to measure its size. If it is too large to broadcast, this
    falls back to `salted_join`. `how` must be inner, left, left_semi or left_anti.
    """
    lookup = lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return facts.join(lookup.for_join(), list(keys), how)
    return salted_join(facts, lookup.rows, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting any skewed keys.

    Streaming input cannot be sampled, so it is left to Spark's adaptive skew join handling.
    """
    skew_profile = None if facts.isStreaming else detect_skew(facts, keys)
    if skew_profile is None:
        return facts.join(lookup, list(keys), how)
    facts, lookup = skew_profile.salt(facts, lookup)
    return facts.join(lookup, [*keys, SALT], how).drop(SALT)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
