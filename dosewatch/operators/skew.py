"""Skew detection, salting, and range partitioning of skewed groups into task-sized slices.

A placeholder record shared by all unidentified patients can account for a third of a table. A
single sample detects such groups, however well they compress, and provides slice boundaries along
their sort order. Groups and boundaries are materialized as tables, so there is no limit on their
number, and every plan branch and task retry assigns a row to the same slice.

Sampling only affects how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.functions.sql import literals
from dosewatch.sources.scratch import SizedTable, materialize, materialize_with_size

# Target rows per slice. A group is split once it reaches twice this size.
SLICE_ROWS_SETTING = "spark.dosewatch.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Helper columns. Both are 0 for non-skewed groups and positive for skewed groups.
SALT, SLICE = "_salt", "_slice"

_SAMPLES_PER_SLICE = 16
# Approximate number of boundaries per node in a group's search tree.
_CUTS_PER_NODE = 32
# Maximum fan-out that slice IDs can encode. A node exceeds it with a probability of 1 in 10^13.
_MAX_CHILDREN = 1023


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the session's target number of rows per slice."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for skewed groups. Slice IDs follow the sort order within each group.

    Each entry in `levels` holds the sorted boundaries (`_cuts`) of one search tree level, keyed by
    `_group` and parent slice. A row is compared with a few dozen boundaries at any group size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    levels: Sequence[SizedTable]

    def place(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column. `df` must contain the key and sort columns."""
        return self._descend(df, _search_cuts_sql(_sort_key_sql(self.order)))

    def cover(self, df: DataFrame, low: str, high: str) -> DataFrame:
        """Replicate each row to every `SLICE` whose first sort column may be in [`low`, `high`].

        A null `high` means there is no upper bound.
        """
        first_child = _count_cuts_sql(f"cut._0 < {low}")
        last_child = _count_cuts_sql(f"{high} IS NULL OR cut._0 <= {high}")
        return self._descend(df, f"explode(sequence({first_child}, {last_child}))")

    def _descend(self, df: DataFrame, child_expr: str) -> DataFrame:
        df = df.selectExpr("*", _group_hash_sql(self.keys), f"0L AS {SLICE}")
        for level in self.levels:
            df = _descend_tree_level(df, level, child_expr)
        return df.drop("_group")


@dataclass(frozen=True)
class SkewProfile:
    """A table's skewed `groups` and a `sample` of its sort keys, collected in one pass."""

    keys: Sequence[str]
    order: Sequence[str]
    groups: DataFrame
    sample: DataFrame
    samples_per_slice: int
    most_slices: int

    def salt(
        self, skewed_df: DataFrame, other_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the skewed groups in `skewed_df` and replicate them in `other_df` for each `SALT`.

        The salt hashes only the `id` column so that column pruning still applies. If there is no
        `id` column, all columns are hashed.
        """
        salt_expr = f"nvl(1 + pmod({row_hash_sql(skewed_df)}, _parts), 0) AS {SALT}"
        replicate_expr = f"explode(nvl(sequence(1L, _parts), array(0L))) AS {SALT}"
        return (
            self._with_parts(skewed_df).selectExpr(*skewed_df.columns, salt_expr),
            self._with_parts(other_df).selectExpr(*other_df.columns, replicate_expr),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-skewed keys and rows with skewed keys."""
        annotated_df = self._with_parts(df)
        non_skewed_df = annotated_df.filter("_parts IS NULL")
        skewed_df = annotated_df.filter("_parts IS NOT NULL")
        return non_skewed_df.select(df.columns), skewed_df.select(df.columns)

    def slices(self) -> Slices:
        """Compute slice boundaries for the skewed groups. Rows with equal sort keys share a slice.

        Upper tree levels use progressively denser random subsamples, and the leaf level uses evenly
        spaced boundaries. No task sorts more than one node's share of the sample.
        """
        stride = self.samples_per_slice
        sample = self.sample.join(self.groups, "_group", "left_semi")
        sample = sample.selectExpr("*", f"0L AS {SLICE}")
        levels = []
        for height in reversed(
            range(math.ceil(math.log(self.most_slices, _CUTS_PER_NODE)))
        ):
            is_boundary = (
                f"pmod(xxhash64(_position), {stride * _CUTS_PER_NODE**height}) = 0"
            )
            random_boundaries = (
                f"sort_array(collect_set(IF({is_boundary}, _position, NULL)))"
            )
            even_boundaries = f"filter(sort_array(collect_set(_position)), (p, n) -> (n + 1) % {stride} = 0)"
            boundaries_expr = f"slice({random_boundaries if height else even_boundaries}, 1, {_MAX_CHILDREN - 1}) AS _cuts"
            levels.append(
                materialize_with_size(
                    sample.groupBy("_group", SLICE).agg(F.expr(boundaries_expr))
                )
            )
            sample = _descend_tree_level(
                sample, levels[-1], _search_cuts_sql("_position")
            )
        return Slices(self.keys, self.order, levels)

    @cached_property
    def _written_groups(self) -> DataFrame:
        return materialize_with_size(self.groups).for_join()

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", _group_hash_sql(self.keys)).join(
            self._written_groups, "_group", "left"
        )


def detect_skew(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    rows_per_slice: int = 0,
) -> SkewProfile | None:
    """Profile `df` in one pass over `keys` and `order_by`. Return None if no group is skewed."""
    slice_size = rows_per_slice or get_rows_per_slice(df.sparkSession)
    stride = min(_SAMPLES_PER_SLICE, slice_size)
    columns = (
        [_group_hash_sql(keys), f"{_sort_key_sql(order_by)} AS _position"]
        if order_by
        else [_group_hash_sql(keys)]
    )
    sample = df.sample(stride / slice_size, seed=0).selectExpr(*columns).persist()
    try:
        largest_group = (
            _find_skewed_groups(sample, stride).orderBy(F.expr("-_parts")).first()
        )
        if largest_group is None:
            return None
        materialized = materialize(sample)
    finally:
        sample.unpersist()
    return SkewProfile(
        keys,
        order_by,
        _find_skewed_groups(materialized, stride),
        materialized,
        stride,
        largest_group["_parts"],
    )


def row_hash_sql(df: DataFrame) -> str:
    """Return SQL that hashes each row by `id`, or by all columns if there is no `id` column."""
    return f"xxhash64({'id' if 'id' in df.columns else ', '.join(df.columns)})"


def _find_skewed_groups(sample: DataFrame, stride: int) -> DataFrame:
    groups = sample.groupBy("_group").count().filter(f"count >= {2 * stride}")
    return groups.selectExpr("_group", f"ceil(count / {stride}) AS _parts")


def _descend_tree_level(df: DataFrame, level: SizedTable, child_expr: str) -> DataFrame:
    """Extend each row's slice ID with the index of the child node selected by `child_expr`."""
    joined = df.join(level.for_join(), ["_group", SLICE], "left")
    slice_expr = f"{SLICE} * {_MAX_CHILDREN + 1} + _child AS {SLICE}"
    output_exprs = (slice_expr if name == SLICE else name for name in df.columns)
    return joined.selectExpr("*", f"{child_expr} AS _child").selectExpr(*output_exprs)


def _count_cuts_sql(predicate: str) -> str:
    """Return SQL for the child index: 1 + boundaries matching `predicate`, or 0 without a node."""
    return f"nvl(1 + array_size(filter(_cuts, cut -> {predicate})), 0)"


def _search_cuts_sql(sort_key: str) -> str:
    """Return a binary search equivalent of `_count_cuts_sql` for boundaries <= `sort_key`."""
    steps = literals(2**bit for bit in reversed(range(_MAX_CHILDREN.bit_length())))
    step_expr = (
        f"IF(get(_cuts, _passed + _step - 1) <= {sort_key}, _passed + _step, _passed)"
    )
    return f"IF(_cuts IS NULL, 0, 1 + aggregate(array({steps}), 0, (_passed, _step) -> {step_expr}))"


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _group"


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(f'{expr} AS _{index}' for index, expr in enumerate(order_by))})"
