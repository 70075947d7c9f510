"""Helpers for building Spark SQL expressions and DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: str | bool | int | date | None) -> str:
    """Format a Python value as a SQL literal. Datetimes are treated as timezone-naive."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def literals(values: Iterable) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `agg`, which has no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so that it is evaluated once per row.

    Spark inlines a regular column's definition into every filter on that column, but does not
    inline the output of a generator.
    """
    return f"explode(array({expression}))"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def aggregate_to_rows(df: DataFrame, agg_lists: Iterable[str]) -> DataFrame:
    """Compute aggregate lists that share a schema in a single pass, returning one row per list."""
    structs = ", ".join(f"struct({agg_list})" for agg_list in agg_lists)
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters that can be read without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
