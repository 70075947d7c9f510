"""Sampling and skew-resistant aggregation helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.sources.scratch import materialize_with_size


def sample_by_hash(
    df: DataFrame, limit: int, key: str, seed: int, row_count: int | None = None
) -> DataFrame:
    """Return up to `limit` rows with the lowest seeded hash of `key`, regardless of partitioning.

    Each task first filters out hashes that are too high to qualify, so the final sort does not
    grow with the input. Pass `row_count`, if known, to avoid counting `df`.
    """
    row_count = df.count() if row_count is None else row_count
    hash_expr = f"shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2.0**53}D"
    fraction = (limit + 6 * limit**0.5 + 20) / max(row_count, 1)
    return (
        df.filter(f"{hash_expr} < {fraction}D").orderBy(F.expr(hash_expr)).limit(limit)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[str, str]],
    having: str,
    how: str = "inner",
) -> DataFrame:
    """Join each group's aggregates onto its rows without shuffling a whole group to one task.

    `aggregates` maps a new column to (function, expression), where function is `sum`, `min` or
    `max`. Only groups that satisfy `having` match. The aggregates are broadcast if their measured
    size allows. Otherwise each group is salted by a hash of `salt_by`, and its aggregates are
    replicated for each salt it contains.
    """
    agg_exprs = (
        f"{func}({expr}) AS {name}" for name, (func, expr) in aggregates.items()
    )
    groups = materialize_with_size(
        df.groupBy(*keys).agg(*exprs(*agg_exprs)).filter(having)
    )
    if groups.fits_broadcast:
        return df.join(groups.for_join(), list(keys), how)
    num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_by}), 4 * {num_partitions})")
    )
    salted_groups = (
        salted.select(*keys, "_salt").distinct().join(groups.rows, list(keys))
    )
    return salted.join(salted_groups, [*keys, "_salt"], how).drop("_salt")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = "_" + name
    return name
