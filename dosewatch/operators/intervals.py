"""Point-in-interval joins and interval overlap operators.

An interval is a row with `start` and `stop`. Both bounds are inclusive, a null `stop` means the
interval is open-ended, and an interval with `stop` before `start` is empty.

The number of matches is quadratic in group size. Only `join_active` enumerates them; the counting
operators use a sweep line over the sorted endpoints and stay linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import union_all
from dosewatch.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_min,
    total,
)
from dosewatch.operators.skew import (
    SALT,
    SLICE,
    SkewProfile,
    detect_skew,
    row_hash_sql,
    get_rows_per_slice,
)

IS_VALID_INTERVAL = "(stop IS NULL OR start <= stop)"

# Each point is compared with every interval overlapping its slice, so use smaller slices.
_POINT_SLICE_DIVISOR = 40
# Event order at equal timestamps: interval starts, then points, then interval stops.
_OPEN, _POINT, _CLOSE = 0, 1, 2
_SWEEP_ORDER = ("_time", "_phase")
# Time is bucketed into a hierarchy of aligned cells, each level 2^8 times as wide as the last.
_CELL_BITS = 8


def contains_sql(time_col: str) -> str:
    """Return a SQL predicate that checks whether the row's interval contains `time_col`."""
    return f"(start <= {time_col} AND (stop IS NULL OR {time_col} <= stop))"


def join_active(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each point on `keys` to every interval that contains its `time_col`."""
    matches, grid_cols = grid_join_active(
        points, intervals, keys, time_col, detect_skew(intervals, keys)
    )
    return matches.drop(*grid_cols)


def grid_join_active(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    crowds: SkewProfile | None,
) -> tuple[DataFrame, list[str]]:
    """Return the `join_active` matches and the names of the extra join key columns.

    `crowds` is the skew profile of the intervals. Skewed keys are partitioned over a grid: points
    are sliced by time, and each interval is replicated only to the slices it overlaps. Intervals
    are also salted if they are skewed.
    """
    spark, intervals, grid_cols = (
        points.sparkSession,
        intervals.filter(IS_VALID_INTERVAL),
        [],
    )
    points_per_slice = max(2, get_rows_per_slice(spark) // _POINT_SLICE_DIVISOR)
    if point_skew := detect_skew(
        points, keys, [time_col, row_hash_sql(points)], points_per_slice
    ):
        slices = point_skew.slices()
        points, intervals = slices.place(points), slices.cover(
            intervals, "start", "stop"
        )
        grid_cols.append(SLICE)
    if crowds:
        intervals, points = crowds.salt(intervals, points)
        grid_cols.append(SALT)
    if grid_cols:
        # Spark sizes tasks by input, so it would coalesce grid cells whose output is far larger.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        points, intervals = (
            df.repartition(num_partitions, *keys, *grid_cols)
            for df in (points, intervals)
        )
    return (
        points.join(intervals, [*keys, *grid_cols]).filter(contains_sql(time_col)),
        grid_cols,
    )


def count_active(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to each point: the number of same-key intervals containing `time_col`."""
    events = union_all(
        [_build_endpoint_events(intervals, keys), _build_point_events(points, time_col)]
    )
    running_df = with_running_aggregates(
        events, keys, _SWEEP_ORDER, tiebreak="_tie", **{output_col: total("_step")}
    )
    return running_df.filter(f"_phase = {_POINT}").select(*points.columns, output_col)


def count_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Count the contained `points` and find the `first_point`, grouped by interval columns `by`.

    A point is counted once for each interval that contains it.
    """
    interval_cols = list(dict.fromkeys([*keys, *by, "stop"]))
    point_events = _build_point_events(points, time_col).select(
        *keys, *_SWEEP_ORDER, "_tie"
    )
    running_df = with_running_aggregates(
        union_all([_build_endpoint_events(intervals, interval_cols), point_events]),
        keys,
        _SWEEP_ORDER,
        tiebreak="_tie",
        descending=True,
        _later=total(f"int(_phase = {_POINT})"),
        _next=running_min(f"IF(_phase = {_POINT}, _time, NULL)"),
    )
    # Points in an interval = points after its start event - points after its stop event.
    return (
        running_df.filter(f"_phase != {_POINT}")
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(_step * _later) AS points",
                "min(IF(stop IS NULL OR _next <= stop, _next, NULL)) AS first_point",
            )
        )
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], side: str, partner: str
) -> DataFrame:
    """Count the `pairs` of overlapping intervals per key.

    The boolean column `side` assigns each interval to one of two sides, and the `partner` column
    specifies which side it pairs with. Empty intervals are excluded.
    """
    running_df = with_running_aggregates(
        _build_endpoint_events(intervals, [*keys, side, partner]),
        keys,
        _SWEEP_ORDER,
        tiebreak="_tie",
        _open_true=total(f"IF({side}, _step, 0)"),
        _open_false=total(f"IF({side}, 0, _step)"),
    )
    # Count each pair once, at the start of its later interval.
    starts_by_key = running_df.filter(f"_phase = {_OPEN}").groupBy(*keys)
    return starts_by_key.agg(
        F.expr(f"sum(IF({partner}, _open_true, _open_false)) AS pairs")
    )


def count_spanning(
    ranges: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return partial counts (`pairs`) that sum to the number of intervals containing each range.

    A range runs from timestamp `low` to `high`. Matches for non-skewed keys are joined directly.
    For skewed keys, the time up to `low` is decomposed into a few aligned cells, and the intervals
    starting in those cells are counted if they also contain `high`.
    """
    skew_profile = detect_skew(intervals, keys)
    if skew_profile:
        (ranges, skewed_ranges), (intervals, skewed_intervals) = map(
            skew_profile.split, (ranges, intervals)
        )
    matches, _ = grid_join_active(ranges, intervals, keys, "high", crowds=None)
    matches = matches.filter("start <= low").selectExpr(*ranges.columns, "1L AS pairs")
    if skew_profile is None:
        return matches

    widths_expr = f"explode(sequence(0, 63, {_CELL_BITS})) AS _width"
    start_cells = skewed_intervals.selectExpr("*", widths_expr)
    start_cells = start_cells.selectExpr(
        "*", f"shiftright({_microseconds_sql('start')}, _width) AS _cell"
    )
    # At each width, take the cells before the one containing `low` + 1, within the same parent.
    range_cells = (
        skewed_ranges.selectExpr("*", widths_expr)
        .selectExpr("*", f"shiftright({_microseconds_sql('low')} + 1, _width) AS _past")
        .selectExpr("*", f"explode(sequence(_past & -{2**_CELL_BITS}, _past)) AS _cell")
        .filter("_cell < _past")
    )
    cell_counts = count_active(
        range_cells, start_cells, [*keys, "_width", "_cell"], "high", "pairs"
    )
    return matches.unionByName(cell_counts.filter("pairs > 0").select(*matches.columns))


def trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each timestamp interval to remove overlap with earlier intervals in its group.

    The resulting intervals are disjoint and cover the same time. Rows must have a unique `id`.
    """
    stop_expr = "struct(stop IS NULL AS endless, stop)"
    running_df = with_running_aggregates(
        intervals.filter(IS_VALID_INTERVAL),
        keys,
        ["start", "id"],
        _reach=running_max(stop_expr),
    )
    return (
        running_df.filter(f"_reach IS NULL OR {stop_expr} > _reach")
        .withColumn(
            "start", F.expr("greatest(start, _reach.stop + INTERVAL 1 MICROSECOND)")
        )
        .drop("_reach")
    )


def _microseconds_sql(time_col: str) -> str:
    """Return SQL converting a TIMESTAMP_NTZ to non-negative microseconds, ignoring time zone."""
    return f"bigint(CAST({time_col} - TIMESTAMP_NTZ '0000-01-01' AS decimal(20, 6)) * 1000000)"


def _build_endpoint_events(intervals: DataFrame, columns: Sequence[str]) -> DataFrame:
    endpoints_expr = (
        f"stack(2, start, {_OPEN}, 1, stop, {_CLOSE}, -1) AS (_time, _phase, _step)"
    )
    events = intervals.filter(IS_VALID_INTERVAL).selectExpr(
        *columns, "xxhash64(*) AS _tie", endpoints_expr
    )
    return events.filter("_time IS NOT NULL")


def _build_point_events(points: DataFrame, time_col: str) -> DataFrame:
    return points.selectExpr(
        "*", "xxhash64(*) AS _tie", f"{time_col} AS _time", f"{_POINT} AS _phase"
    )
