"""Running aggregates, row numbers and as-of joins over groups of any size.

A standard window sends an entire group to one task. These operators range-partition skewed groups
into slices, evaluate the window within each slice, and propagate results across slices using one
summary row per slice. The rows are shuffled once either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import union_all
from dosewatch.operators.skew import SLICE, Slices, detect_skew, get_rows_per_slice
from dosewatch.sources.scratch import materialize, materialize_with_size


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge partial results across slices."""

    value: str
    aggregate: Callable[[Column], Column]
    # Merges the result within the current slice with the result of all preceding slices.
    combine: Callable[[Column, Column], Column]
    # Whether to summarize a slice by its last value instead of by `aggregate`.
    positional: bool = False


def total(value: str) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, prior: F.zeroifnull(local) + F.zeroifnull(prior)
    )


def running_max(value: str) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: str) -> RunningAggregate:
    """Build a running minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


def previous_value(value: str) -> RunningAggregate:
    """Build a `lag`-style aggregate that returns the previous row's value, even if it is null."""
    return RunningAggregate(
        f"named_struct('value', {value})",
        F.last,
        lambda local, prior: F.coalesce(local, prior)["value"],
        positional=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    tiebreak: str | None = None,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in `aggregates`, computed over the preceding rows in each group.

    `descending` reverses the sort order. Null keys form their own group. If rows that tie on
    `order_by` may be processed in any order, `tiebreak` names a column used to split large runs of
    ties across slices.
    """
    slice_order = [*order_by, tiebreak] if tiebreak else order_by
    if skew_profile := detect_skew(rows, keys, slice_order):
        return _aggregate_in_slices(rows, skew_profile.slices(), descending, aggregates)
    window = _preceding_rows_window(keys, order_by, descending)
    null_col = F.lit(None)
    return rows.withColumns(
        {
            name: agg.combine(agg.aggregate(F.expr(agg.value)).over(window), null_col)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_in_slices(
    rows: DataFrame,
    slices: Slices,
    descending: bool,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    keys, order_by = slices.keys, slices.order
    sliced = slices.place(rows)
    join_key = F.struct(*keys, SLICE).alias("_place")
    last_value_by = F.min_by if descending else F.max_by

    def summarize_slice(agg: RunningAggregate) -> Column:
        value = F.expr(agg.value)
        if agg.positional:
            return last_value_by(value, F.struct(*order_by))
        return agg.aggregate(value)

    prior_slices_window = _preceding_rows_window(keys, [SLICE], descending)
    prior_results = materialize_with_size(
        sliced.filter(f"{SLICE} > 0")
        .groupBy(*keys, SLICE)
        .agg(*(summarize_slice(agg).alias(name) for name, agg in aggregates.items()))
        .select(
            join_key,
            *(
                agg.aggregate(F.col(name))
                .over(prior_slices_window)
                .alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    local_window = _preceding_rows_window([*keys, SLICE], order_by, descending)
    local_results = sliced.select(
        "*",
        join_key,
        *(
            agg.aggregate(F.expr(agg.value)).over(local_window).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    return local_results.join(prior_results.for_join(), "_place", "left").select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    sort_cols = map(F.desc, order_by) if descending else order_by
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    ends_in_counter: bool = False,
) -> DataFrame:
    """Add a zero-based row number per group as `output_col`. `order_by` must have no ties.

    Set `ends_in_counter` when the last `order_by` column is an integer such as a line number.
    Fixed-width ranges of it are then used as slices, which avoids a boundary search for each row.
    """
    if not ends_in_counter:
        return with_running_aggregates(rows, keys, order_by, **{output_col: total("1")})
    *leading_cols, counter_col = order_by
    sliced = rows.selectExpr(
        "*", f"{counter_col} div {get_rows_per_slice(rows.sparkSession)} AS _range"
    )
    slice_keys = [*keys, *leading_cols, "_range"]
    join_key = F.struct(*slice_keys).alias("_place")
    slice_sizes = materialize(
        sliced.groupBy(*slice_keys).agg(F.expr("count(*) AS _rows"))
    )
    running_counts = with_running_aggregates(
        slice_sizes, keys, [*leading_cols, "_range"], _far=total("_rows")
    )
    offsets = materialize_with_size(running_counts.select(join_key, "_far"))
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy(*slice_keys).orderBy(counter_col))
        .alias("_near")
    )
    numbered = (
        sliced.select("*", local_row_number)
        .select("*", join_key)
        .join(offsets.for_join(), "_place")
    )
    return numbered.select(*rows.columns, F.expr("_far + _near - 1").alias(output_col))


def as_of_join(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    at: str,
    record_order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Left-join each probe row to the nearest record with the same keys.

    `record_order` is the records' time column followed by any tiebreakers. The match is the last
    record at or before the probe's time `at` or, with `forward`, the first one strictly after it.
    Both sides are unioned and sorted, so no candidate row pairs are generated.
    """
    value_cols = [
        name for name in records.columns if name not in (*keys, *record_order)
    ]
    events = union_all(
        [
            records.selectExpr(
                *keys,
                f"{record_order[0]} AS _time",
                "false AS _is_probe",
                f"xxhash64({', '.join(record_order)}) AS _tie",
                f"struct({', '.join([*record_order, *value_cols])}) AS _record",
            ),
            probes.selectExpr(
                "*", f"{at} AS _time", "true AS _is_probe", "xxhash64(*) AS _tie"
            ),
        ]
    )
    nearest = running_min("_record") if forward else running_max("_record")
    merged = with_running_aggregates(
        events,
        keys,
        ["_time", "_is_probe"],
        tiebreak="_tie",
        descending=forward,
        _nearest=nearest,
    )
    return merged.filter("_is_probe").select(*probes.columns, "_nearest.*")


def top_k_rows(rows: DataFrame, k: int, *order_by: str) -> DataFrame:
    """Return the first `k` rows by ascending `order_by` expressions, with a 1-based `position`."""
    sort_key = ", ".join(
        f"{expression} AS _{index}" for index, expression in enumerate(order_by)
    )
    top_rows = rows.orderBy(*exprs(*order_by)).limit(k)
    ranked_expr = (
        f"sort_array(collect_list(struct({sort_key}, struct(*) AS row))).row AS ranked"
    )
    numbered = top_rows.selectExpr(ranked_expr).selectExpr(
        "posexplode(ranked) AS (index, row)"
    )
    return numbered.selectExpr("index + 1 AS position", "row.*")
