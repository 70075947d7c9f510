"""Screen pairs of drug classes for interactions not covered by existing rules.

Each patient's observation time is split into periods with a constant set of active classes. A
self-controlled case series, which controls for baseline health, first models acute visits using
main effects only. The pairs with the largest residuals then get interaction terms, and all terms
are fitted jointly so that a pair's effect is not attributed to a single drug or to another pair.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.coverage import TREATMENT_KEYS, build_coverage_spans
from dosewatch.functions.clinical import ACUTE_CLASSES, STUDY_END
from dosewatch.functions.sql import constant_table, exprs, literal, literals
from dosewatch.models.case_series import fit_case_series
from dosewatch.operators.intervals import join_active
from dosewatch.operators.joins import union_all
from dosewatch.sources.scratch import materialize

_PAIR_KEYS = ["class_a", "class_b"]
_ESTIMATES_SCHEMA = (
    "class_a string, class_b string, rate_ratio double, ratio_lower_bound double"
)


def discover_interactions(
    patients: DataFrame,
    visits: DataFrame,
    classified_fills: DataFrame,
    rules: DataFrame,
    z: float = 3.0,
    min_patients: int = 3,
    max_pairs: int = 300,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Return all concurrently used class pairs that have no rule, strongest signal first.

    `rate_ratio` is the multiplicative effect of joint use on the rate of acute visit days, beyond
    the two main effects. `ratio_lower_bound` is `z` standard errors below it on the log scale. A
    pair is `proposed` if that bound exceeds 1 and at least `min_patients` patients had a visit
    while on both classes. All pairs are screened, but both estimates are null outside the
    `max_pairs` pairs with the largest absolute standardised residuals.
    """
    regimens = materialize(
        _build_regimens(patients, classified_fills, visits, study_end)
    )
    pair_stats = materialize(
        _explode_class_pairs(regimens)
        .groupBy(*_PAIR_KEYS, "patient_id")
        .agg(*exprs("sum(days) AS days", "sum(events) AS visits"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            *exprs(
                "count(*) AS patients",
                "count_if(visits > 0) AS patients_with_visit",
                "sum(days) AS joint_days",
                "sum(visits) AS observed_visits",
            )
        )
    )
    estimates = constant_table(
        pair_stats.sparkSession,
        _estimate_rate_ratios(regimens, z, max_pairs),
        _ESTIMATES_SCHEMA,
    )
    known_pairs = rules.selectExpr(
        "least(class_a, class_b)", "greatest(class_a, class_b)"
    ).toDF(*_PAIR_KEYS)
    is_proposed = (
        f"(ratio_lower_bound > 1 AND patients_with_visit >= {min_patients}) IS TRUE"
    )
    return (
        pair_stats.join(known_pairs, _PAIR_KEYS, "left_anti")
        .join(estimates, _PAIR_KEYS, "left")
        .selectExpr("*", f"{is_proposed} AS proposed")
        .orderBy(F.desc("ratio_lower_bound"), *_PAIR_KEYS)
    )


def _estimate_rate_ratios(regimens: DataFrame, z: float, max_pairs: int) -> list[dict]:
    """Screen all pairs against a main-effects model, then fit those with the largest residuals."""
    class_rows = regimens.selectExpr("explode(classes)").distinct().collect()
    class_names = sorted(name for (name,) in class_rows)
    if len(class_names) < 2:
        return []
    indices_expr = f"transform(classes, name -> array_position(array({literals(class_names)}), name) - 1)"
    patients = materialize(
        regimens.groupBy("patient_id")
        .agg(
            F.expr(
                f"collect_list(struct({indices_expr} AS taken, days, events, time)) AS periods"
            )
        )
        .filter("size(periods) > 1 AND array_max(periods.events) > 0")
    )
    main_terms = [(index, index) for index in range(len(class_names))]
    residuals = fit_case_series(patients, len(class_names), main_terms).surprise
    candidate_pairs = (
        (a, b) for b in range(len(class_names)) for a in range(b) if residuals[a, b]
    )
    top_pairs = sorted(candidate_pairs, key=lambda pair: -abs(residuals[pair]))[
        :max_pairs
    ]
    fit = fit_case_series(patients, len(class_names), top_pairs + main_terms)
    return [
        {
            "class_a": class_names[a],
            "class_b": class_names[b],
            "rate_ratio": math.exp(effect),
            "ratio_lower_bound": math.exp(effect - z * std_error),
        }
        for (a, b), effect, std_error in zip(top_pairs, fit.effects, fit.errors)
    ]


def _build_regimens(
    patients: DataFrame, classified_fills: DataFrame, visits: DataFrame, study_end: date
) -> DataFrame:
    """Aggregate `days`, `events` and mean `time` per patient and set of active `classes`.

    An event is a day with an acute visit, so duplicate visits count once. Time is measured from
    the day after a patient's first visit in units of 50 years, which puts the time trend on about
    the same scale as a drug effect.
    """
    entry_dates = visits.groupBy("patient_id").agg(
        F.expr("date_add(min(start), 1) AS entered")
    )
    exit_expr = f"date_add(least(deathdate, {literal(study_end)}), 1) AS left"
    cohort = materialize(
        patients.selectExpr("id AS patient_id", exit_expr).join(
            entry_dates, "patient_id"
        )
    )
    # Start exposure the day after treatment begins, so the prescribing visit is not attributed to it.
    spans = materialize(
        build_coverage_spans(classified_fills, TREATMENT_KEYS, study_end).selectExpr(
            *TREATMENT_KEYS, "date_add(first_day, 1) AS start", "last_day AS stop"
        )
    )
    acute_visits = visits.filter(
        f"lower(trim(encounterclass)) IN ({literals(ACUTE_CLASSES)})"
    )
    boundaries = union_all(
        [
            cohort.selectExpr("patient_id", "entered AS day"),
            spans.selectExpr(
                "patient_id", "explode(array(start, date_add(stop, 1))) AS day"
            ),
            acute_visits.selectExpr("patient_id", "date(start) AS day", "1 AS events"),
        ]
    )
    next_boundary = "nvl(lead(day) OVER (PARTITION BY patient_id ORDER BY day), left)"
    periods = materialize(
        boundaries.groupBy("patient_id", "day")
        .agg(F.expr("zeroifnull(max(events)) AS events"))
        .join(cohort, "patient_id")
        .filter("entered <= day AND day < left")
        .selectExpr(
            "patient_id",
            "day",
            "entered",
            f"datediff({next_boundary}, day) AS days",
            "events",
        )
    )
    mean_time_expr = (
        "sum(days * (datediff(day, entered) + days / 2)) / sum(days) / 18262.5D AS time"
    )
    return (
        union_all([periods, join_active(periods, spans, ["patient_id"], "day")])
        .groupBy(*periods.columns)
        .agg(F.expr("sort_array(collect_list(drug_class)) AS classes"))
        .groupBy("patient_id", "classes")
        .agg(*exprs("sum(days) AS days", "sum(events) AS events", mean_time_expr))
    )


def _explode_class_pairs(df: DataFrame) -> DataFrame:
    """Explode `classes` into one row per pair. The curated class list bounds the fan-out."""
    exploded = df.selectExpr("*", "posexplode(classes) AS (position, class_a)")
    return exploded.selectExpr(
        "*", "explode(slice(classes, position + 2, size(classes))) AS class_b"
    )
