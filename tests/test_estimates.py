"""Tests that the approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from dosewatch.operators.sketches import find_heavy_hitters
from dosewatch.plans import profiling
from dosewatch.schema import TABLES
from tests.support import run_duckdb_query, sample_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "empty": empty_dir}.get(
        request.param, sample_dir("sf0.1")
    )


def is_close_count(estimate: int, exact: int) -> bool:
    return (
        estimate == exact
        if exact <= 1
        else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_column_cardinality(spark, data_dir):
    rows = profiling.approx_column_cardinality(spark, data_dir).collect()
    estimates = {row[:2]: row.approx_distinct for row in rows}
    assert len(estimates) == 72
    for name, table in TABLES.items():
        (counts,) = run_duckdb_query(
            data_dir, f"SELECT count(DISTINCT COLUMNS(*)) FROM {name}"
        )[1]
        for column, exact in zip(table.columns, counts):
            assert is_close_count(estimates[name, column], exact), (name, column)


def test_reading_quantiles(spark, data_dir):
    sql = """
        SELECT code, units, list(value_numeric) FROM observations
        WHERE value_numeric IS NOT NULL GROUP BY ALL
    """
    series = {row[:2]: sorted(row[2]) for row in run_duckdb_query(data_dir, sql)[1]}
    rows = profiling.approx_reading_quantiles(spark, data_dir).collect()
    for code, units, reading_count, *estimates in rows:
        values = series.pop((code, units))
        assert reading_count == len(values) and estimates == sorted(estimates)
        tolerance = 0.002 * reading_count + 1
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * reading_count
                <= max_rank + tolerance
            )
    assert not series


def test_rolling_patients(spark, data_dir):
    sql = """
        WITH tests AS (SELECT *, date_trunc('month', date)::DATE AS month FROM observations)
        SELECT code, now.month, readings, count(DISTINCT patient_id)
        FROM (SELECT code, month, count(*) AS readings FROM tests GROUP BY ALL) now
        JOIN tests USING (code)
        WHERE date_diff('month', tests.month, now.month) BETWEEN 0 AND 11
        GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_duckdb_query(data_dir, sql)[1]}
    rows = profiling.approx_rolling_patients(spark, data_dir).collect()
    estimates = {row[:3]: row.approx_patients for row in rows}
    assert estimates.keys() == exact.keys()
    assert all(is_close_count(estimates[key], exact[key]) for key in exact)


def test_heavy_hitter_patients(spark, data_dir):
    exact = dict(
        run_duckdb_query(
            data_dir, "SELECT patient_id, count(*) FROM observations GROUP BY ALL"
        )[1]
    )
    total = sum(exact.values())
    rows = profiling.approx_heavy_patients(spark, data_dir).collect()
    assert {p for p, count in exact.items() if count > 0.01 * total} <= {
        row[0] for row in rows
    }
    for patient_id, estimate, total_readings in rows:
        assert exact[patient_id] >= 0.005 * total and total_readings == total
        assert abs(estimate - exact[patient_id]) <= math.ceil(0.0025 * total)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 100000 THEN -1 WHEN id % 66 = 0 THEN -2 ELSE id END"
    df = spark.range(300_000, numPartitions=300).selectExpr(
        f"string({value_expr}) AS value"
    )
    estimates = {
        item: count
        for item, count, _ in find_heavy_hitters(df, "value", 0.01).collect()
    }
    assert estimates == pytest.approx({"-1": 100_000, "-2": 3_030}, abs=300)
