"""Exact medians for groups of any size.

Spark's `median` holds all distinct values of a group in one task's memory. This implementation
keeps them as rows and finds the middle one or two with a cumulative count over the sorted values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.ordered import with_running_aggregates, total


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the median of `value_col`, weighted by `frequency_col`, for each non-null key.

    For an even count, the two middle values are averaged. In the result, `output_col` holds the
    median and `frequency_col` holds the group size.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.expr(f"sum({frequency_col}) AS _size"))
    ranked = with_running_aggregates(
        histogram, keys, [value_col], _below=total(frequency_col)
    )
    middle_values = lookup_join(ranked, group_sizes, keys).filter(
        f"2 * _below <= _size AND _size <= 2 * (_below + {frequency_col})"
    )
    return middle_values.groupBy(*keys).agg(
        *exprs(
            f"min({value_col}) / 2 + max({value_col}) / 2 AS {output_col}",
            f"max(_size) AS {frequency_col}",
        )
    )
