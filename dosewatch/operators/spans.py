"""Operators on date spans: rows with inclusive `first_day` and `last_day` bounds.

Rows are first aggregated to one per key and day. Each window partition is then bounded by the
number of calendar days, however many rows a key has, so these operators need no skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosewatch.functions.sql import exprs

SPAN_DAYS = "(datediff(last_day, first_day) + 1)"


def merge_spans(spans: DataFrame, keys: Sequence[str], max_step: int = 1) -> DataFrame:
    """Merge each key's spans wherever covered days are at most `max_step` days apart.

    By default, this merges overlapping and adjacent spans. In the result, `spans` is the number of
    rows merged and `covered_days` is the number of distinct days covered.
    """
    daily = spans.groupBy(*keys, "first_day").agg(
        *exprs("max(last_day) AS last_day", "count(*) AS spans")
    )
    new_days_expr = "datediff(last_day, greatest(_reach, date_sub(first_day, 1)))"
    return summarise_runs(
        daily,
        keys,
        "sum(spans) AS spans",
        f"sum(greatest({new_days_expr}, 0)) AS covered_days",
        max_step=max_step,
    )


def summarise_runs(
    spans: DataFrame, keys: Sequence[str], *aggregates: str, max_step: int = 1
) -> DataFrame:
    """Group spans into runs (gaps and islands) and return one span per run with SQL `aggregates`.

    The input must have at most one span per key and `first_day`.
    """
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_count_expr = f"count_if(datediff(first_day, _reach) > {max_step})"
    return (
        spans.selectExpr(
            "*", f"max(last_day) OVER ({window_sql} AND 1 PRECEDING) AS _reach"
        )
        .selectExpr(
            "*", f"{gap_count_expr} OVER ({window_sql} AND CURRENT ROW) AS _run"
        )
        .groupBy(*keys, "_run")
        .agg(
            *exprs(
                "min(first_day) AS first_day", "max(last_day) AS last_day", *aggregates
            )
        )
        .drop("_run")
    )


def overlay_spans(spans: DataFrame, keys: Sequence[str], **weights: str) -> DataFrame:
    """Split each key's timeline at span boundaries and sum `weights` over the active spans.

    The resulting segments are disjoint. Gaps between spans have sums of 0.
    """
    boundaries_expr = (
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (_day, _sign)"
    )
    deltas = (
        spans.selectExpr("*", boundaries_expr)
        .groupBy(*keys, "_day")
        .agg(
            *exprs(
                *(
                    f"sum(_sign * ({weight})) AS {name}"
                    for name, weight in weights.items()
                )
            )
        )
    )
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY _day"
    return deltas.selectExpr(
        *keys,
        "_day AS first_day",
        f"date_sub(lead(_day) OVER ({window_sql}), 1) AS last_day",
        *(f"sum({name}) OVER ({window_sql}) AS {name}" for name in weights),
    ).filter("last_day IS NOT NULL")
