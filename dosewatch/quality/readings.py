"""Statistics for lab and vital readings, and plausibility checks with data-driven thresholds.

Readings are compared within a series, defined by test code and unit. Units are not converted, and
readings with a null unit form a separate series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs, literals
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.medians import exact_median
from dosewatch.operators.ordered import with_running_aggregates, previous_value
from dosewatch.operators.sketches import distinct_sketch_sql, find_heavy_hitters
from dosewatch.quality.rules import IS_MEASUREMENT
from dosewatch.sources.scratch import materialize, materialize_with_size

# Scales a median absolute deviation to the standard deviation of a normal distribution
# (Iglewicz and Hoaglin, "How to detect and handle outliers", 1993).
MAD_SCALE = 0.6745
_QUANTILE_ACCURACY = 2_000


def compute_series_statistics(observations: DataFrame) -> DataFrame:
    """Compute exact summary statistics per series, including the median."""
    readings = _select_numeric_readings(observations)
    stats = readings.groupBy("series").agg(
        *exprs(
            "count(*) AS readings",
            "count(DISTINCT patient_id) AS patients",
            "min(value_numeric) AS min_value",
            "max(value_numeric) AS max_value",
            "avg(value_numeric) AS mean_value",
            "stddev_samp(value_numeric) AS stddev_value",
        )
    )
    medians = _compute_medians(materialize(_build_histogram(readings))).drop("count")
    return stats.join(medians, "series").selectExpr("series.*", "* EXCEPT (series)")


def find_outliers(
    observations: DataFrame, max_score: float = 3.5, min_readings: int = 20
) -> DataFrame:
    """Return readings whose absolute modified z-score exceeds `max_score`.

    Scores use the median and median absolute deviation (MAD) of the reading's series.
    """
    readings = _select_numeric_readings(observations)
    histogram = materialize(_build_histogram(readings))
    medians = materialize_with_size(
        _compute_medians(histogram).filter(f"count >= {min_readings}").drop("count")
    )
    deviations = lookup_join(histogram, medians, ["series"]).selectExpr(
        "series", "abs(value_numeric - median_value) AS deviation", "count"
    )
    series_mads = exact_median(
        deviations, ["series"], "deviation", "count", "mad"
    ).filter("mad > 0")
    series_stats = medians.rows.join(series_mads, "series")
    return (
        lookup_join(readings.drop("patient_id"), series_stats, ["series"])
        .selectExpr(
            "id AS observation_id",
            "series.*",
            "value_numeric",
            "median_value",
            "mad",
            f"try_divide({MAD_SCALE}D * (value_numeric - median_value), mad) AS score",
        )
        .filter(f"abs(score) > {max_score}")
    )


def find_abrupt_changes(observations: DataFrame, factor: float = 4) -> DataFrame:
    """Return measurements above `factor` or below 1/`factor` times the patient's previous value."""
    partition_keys = ["patient_id", "code", "units"]
    readings = observations.filter(f"{IS_MEASUREMENT} AND value_numeric IS NOT NULL")
    with_previous = with_running_aggregates(
        readings,
        partition_keys,
        ["date", "id"],
        before=previous_value("struct(id, value_numeric AS value)"),
    )
    expected_range = f"BETWEEN before.value / {factor} AND before.value * {factor}"
    return with_previous.filter(
        f"before.value > 0 AND value_numeric NOT {expected_range}"
    ).selectExpr(
        "id AS observation_id",
        *partition_keys,
        "value_numeric",
        "before.id AS previous_id",
        "before.value AS previous_value",
    )


def approx_quantiles(
    observations: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per series as columns `p01`, `p25`, etc. Each is an observed value."""
    probabilities = literals(percentile / 100 for percentile in percentiles)
    percentile_expr = f"percentile_approx(value_numeric, array({probabilities}), {_QUANTILE_ACCURACY})"
    return (
        observations.filter("value_numeric IS NOT NULL")
        .groupBy("code", "units")
        .agg(*exprs("count(*) AS readings", f"{percentile_expr} AS estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{value:02d}"
                for index, value in enumerate(percentiles)
            ),
        )
    )


def approx_rolling_patients(observations: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct patients per test and month over a trailing window of `months` months.

    Builds one HyperLogLog sketch per test and month, then merges the sketches over the window.
    """
    rolling_window = (
        "PARTITION BY code ORDER BY year(month) * 12 + month(month)"
        f" RANGE BETWEEN {months - 1} PRECEDING AND CURRENT ROW"
    )
    return (
        observations.groupBy("code", F.expr("trunc(date(date), 'month') AS month"))
        .agg(
            *exprs(
                "count(*) AS readings",
                f"{distinct_sketch_sql('patient_id')} AS patients",
            )
        )
        .selectExpr(
            "* EXCEPT (patients)",
            f"hll_sketch_estimate(hll_union_agg(patients) OVER ({rolling_window})) AS approx_patients",
        )
    )


def find_heavy_hitter_patients(
    observations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find patients with more than `min_share` of all readings, such as shared placeholder ids."""
    heavy_hitters = find_heavy_hitters(observations, "patient_id", min_share)
    return heavy_hitters.toDF("patient_id", "approx_readings", "total_readings")


def _select_numeric_readings(observations: DataFrame) -> DataFrame:
    """Select numeric readings with a `series` struct, a join key that also matches null units."""
    return observations.filter("value_numeric IS NOT NULL").selectExpr(
        "id", "patient_id", "struct(code, units) AS series", "value_numeric"
    )


def _build_histogram(readings: DataFrame) -> DataFrame:
    return readings.groupBy("series", "value_numeric").count()


def _compute_medians(histogram: DataFrame) -> DataFrame:
    return exact_median(histogram, ["series"], "value_numeric", "count", "median_value")
