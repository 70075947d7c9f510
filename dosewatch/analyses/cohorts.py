"""Observational study components: new-user cohorts, matched controls and pre/post comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.coverage import TREATMENT_KEYS, build_coverage_spans
from dosewatch.functions.clinical import STUDY_END, is_acute, years_between
from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.intervals import contains_sql, count_points
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.operators.ordered import with_row_number
from dosewatch.sources.scratch import materialize


def get_index_dates(classified: DataFrame) -> DataFrame:
    """Return the earliest fill start per patient and drug class as `index_start`."""
    return classified.groupBy(*TREATMENT_KEYS).agg(F.expr("min(start) AS index_start"))


def build_new_user_cohort(
    classified: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    careplans: DataFrame,
    lookback_days: int = 365,
) -> DataFrame:
    """Return new users of each drug class with their baseline covariates.

    Patients must have at least `lookback_days` of encounter history before the index date.
    """
    demographics = patients.selectExpr("id AS patient_id", "gender", "birthdate")
    index_dates = (
        get_index_dates(classified)
        .join(demographics, "patient_id")
        .selectExpr(
            *TREATMENT_KEYS,
            "date(index_start) AS index_date",
            "gender",
            f"int(floor({years_between('birthdate', 'date(index_start)')})) AS age_years",
        )
    )
    common_exprs = ["xxhash64(id) AS id", "patient_id"]
    history = union_all(
        [
            encounters.selectExpr(*common_exprs, "date(start) AS visit_day"),
            conditions.selectExpr(*common_exprs, "start", "stop", "code"),
            careplans.selectExpr(*common_exprs, "start", "stop", "true AS is_plan"),
        ]
    )
    days_before = "datediff(index_date, visit_day)"
    is_active = contains_sql("index_date")
    return (
        lookup_join(history, index_dates, ["patient_id"])
        .groupBy(*index_dates.columns)
        .agg(
            *exprs(
                f"count_if({days_before} BETWEEN 1 AND {lookback_days}) AS prior_encounters",
                f"count(DISTINCT IF({is_active}, code, NULL)) AS active_conditions",
                f"count_if(is_plan AND {is_active}) AS active_careplans",
                f"max({days_before}) AS days_on_record",
            )
        )
        .filter(f"days_on_record >= {lookback_days}")
        .drop("days_on_record")
    )


def match_controls(cases: DataFrame, patients: DataFrame, seed: int = 0) -> DataFrame:
    """Match each patient in `cases` to a control on gender and birth year, without replacement.

    Within each stratum, cases and candidate controls are ranked separately by a seeded hash and
    paired by rank. This produces a random matching of maximum size.
    """
    strata_cols = ["gender", "birth_year"]
    case_flags = cases.selectExpr("patient_id AS id", "true AS flagged").distinct()
    population = patients.join(case_flags, "id", "left").selectExpr(
        "id",
        "gender",
        "year(birthdate) AS birth_year",
        "flagged IS TRUE AS is_case",
        f"xxhash64({seed}, id) AS draw",
    )
    ranked = with_row_number(
        materialize(population), [*strata_cols, "is_case"], ["draw", "id"], "seat"
    )
    matches = ranked.groupBy(*strata_cols, "seat").agg(
        *exprs(
            "max(IF(is_case, id, NULL)) AS case_id",
            "max(IF(is_case, NULL, id)) AS control_id",
        )
    )
    return matches.filter("case_id IS NOT NULL").select(
        "case_id", *strata_cols, "control_id"
    )


def self_controlled_rates(
    classified: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Compare acute visit rates in the same patients' exposed and unexposed time, per drug class.

    Sicker patients have both more drugs and more visits; a within-patient comparison controls for
    this confounding. `rate_ratio` is the Mantel-Haenszel estimate stratified by patient. Follow-up
    runs from the first visit until death or the end of the study. The first day of a treatment
    counts as unexposed, so the visit that prompted it is not attributed to the drug.
    """
    end_date_expr = f"least(deathdate, {literal(study_end)}) AS left"
    visits = encounters.selectExpr(
        "id", "patient_id", "date(start) AS day", f"{is_acute()} acute"
    )
    visits = lookup_join(
        visits, patients.selectExpr("id AS patient_id", end_date_expr), ["patient_id"]
    )
    visits = materialize(visits.filter("day <= left"))
    follow_up = visits.groupBy("patient_id", "left").agg(
        *exprs("min(day) AS entered", "count_if(acute) AS visits")
    )
    spans = materialize(
        build_coverage_spans(classified, TREATMENT_KEYS, study_end)
        .join(follow_up, "patient_id")
        .selectExpr(
            *TREATMENT_KEYS,
            "visits",
            "datediff(left, entered) + 1 AS days",
            "greatest(date_add(first_day, 1), entered) AS start",
            "least(last_day, left) AS stop",
        )
    )
    strata = (
        count_points(
            spans, visits.filter("acute"), ["patient_id"], "day", by=spans.columns
        )
        .groupBy(*TREATMENT_KEYS, "visits", "days")
        .agg(
            *exprs(
                "sum(points) AS visits_on", "sum(datediff(stop, start) + 1) AS days_on"
            )
        )
        .selectExpr(
            "*", "visits - visits_on AS visits_off", "days - days_on AS days_off"
        )
    )
    sum_exprs = (
        f"sum({c}) AS {c}" for c in ("days_on", "visits_on", "days_off", "visits_off")
    )
    ratio_expr = (
        "try_divide(sum(visits_on * days_off / days), sum(visits_off * days_on / days))"
    )
    return strata.groupBy("drug_class").agg(
        *exprs("count(*) AS patients", *sum_exprs, f"{ratio_expr} AS rate_ratio")
    )


def lab_change_after_start(
    classified: DataFrame, observations: DataFrame, window_days: int = 365
) -> DataFrame:
    """Average the nearest lab results before and after initiation, per drug class and lab test."""
    readings = observations.filter(
        "category = 'laboratory' AND value_numeric IS NOT NULL"
    ).select("id", "patient_id", "code", "units", "date", "value_numeric")
    readings_in_window = (
        lookup_join(readings, get_index_dates(classified), ["patient_id"])
        .selectExpr(
            "*", "date > index_start AS is_after", "abs(date - index_start) AS distance"
        )
        .filter(f"distance <= INTERVAL {window_days} DAYS")
        .selectExpr(
            "*",
            "struct(distance, ~id AS newest_first, value_numeric AS value) AS reading",
        )
    )
    group_keys = ["drug_class", "code", "units"]
    nearest_readings = readings_in_window.groupBy("patient_id", *group_keys).agg(
        *exprs(
            "min(IF(is_after, NULL, reading)).value AS before",
            "min(IF(is_after, reading, NULL)).value AS after",
        )
    )
    return (
        nearest_readings.filter("before IS NOT NULL AND after IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(*) AS patients",
                "avg(before) AS mean_before",
                "avg(after) AS mean_after",
                "count_if(after > before) AS increased",
            )
        )
    )
