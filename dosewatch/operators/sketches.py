"""Approximate table statistics that use fixed-size sketches to avoid shuffling input rows.

Each task builds a sketch. With hundreds of thousands of tasks there are too many sketches for a
single task to merge, so they are merged in two stages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import constant_table, exprs
from dosewatch.operators.joins import union_all

# 2^15 registers give a standard error of 0.6 percent; low cardinalities are almost exact.
_HLL_BITS = 15
_MERGE_GROUP = "spark_partition_id() div 256 AS _merge_group"


def distinct_sketch_sql(column: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values in a column of any type."""
    return (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS})"
    )


def approx_distinct_per_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count (`approx_distinct`) for each `table_name` and `column_name`."""

    def build_sketches(name: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', {distinct_sketch_sql(column)}" for column in df.columns
        )
        groups = df.selectExpr("*", _MERGE_GROUP).groupBy("_merge_group")
        return groups.agg(F.expr(f"map({map_entries}) AS sketches")).selectExpr(
            f"'{name}' AS table_name", "explode(sketches) AS (column_name, sketch)"
        )

    partial_sketches = union_all(
        build_sketches(name, df) for name, df in tables.items()
    )
    # An empty table has no sketches, but its columns must still appear in the result.
    all_columns = constant_table(
        partial_sketches.sparkSession,
        (
            {"table_name": t, "column_name": c}
            for t, df in tables.items()
            for c in df.columns
        ),
        "table_name string, column_name string",
    )
    return (
        union_all([partial_sketches, all_columns])
        .groupBy(*all_columns.columns)
        .agg(
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_distinct"
            )
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values of `column` in more than `min_share` of all rows, as `item`, `count`, `total`.

    There are no false negatives. The count error is under a tenth of the threshold, and a value is
    reported once its estimated count reaches 75% of the threshold.
    """
    max_tracked = math.ceil(40 / min_share)
    max_reported = math.ceil(2 / min_share)
    partial_sketches = (
        df.selectExpr(column, _MERGE_GROUP)
        .groupBy("_merge_group")
        .agg(
            *exprs(
                f"approx_top_k_accumulate({column}, {max_tracked}) AS part",
                "count(*) AS rows",
            )
        )
    )
    # Spark cannot merge zero sketches, so group by a constant to return no rows for empty input.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            *exprs(
                f"approx_top_k_combine(part, {max_tracked}) AS sketch",
                "sum(rows) AS total",
            )
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_reported}))", "total")
        .filter(f"count >= {0.75 * min_share} * total")
    )
