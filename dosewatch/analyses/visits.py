"""Longitudinal visit analyses: acute visits, their follow-ups and preceding vital signs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.clinical import ACUTE_CLASSES, STUDY_END, is_acute
from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.intervals import count_active, trim_overlaps
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.ordered import as_of_join
from dosewatch.sources.scratch import materialize, estimate_size

FOLLOW_UP_DAYS = 30


def acute_visits(
    encounters: DataFrame,
    extra_cols: Sequence[str] = (),
    classes: tuple[str, ...] = ACUTE_CLASSES,
) -> DataFrame:
    """Return `encounter_id`, `patient_id`, `extra_cols` and `encounter_start` for acute visits."""
    return encounters.filter(is_acute(classes)).selectExpr(
        "id AS encounter_id", "patient_id", *extra_cols, "start AS encounter_start"
    )


def join_registered_patients(
    df: DataFrame, patients: DataFrame, *patient_cols: str
) -> DataFrame:
    """Inner join `df` to the registered patients on `patient_id`, appending `patient_cols`."""
    patient_lookup = estimate_size(
        patients.selectExpr("id AS patient_id", *patient_cols)
    )
    joined = lookup_join(df, patient_lookup, ["patient_id"])
    return joined.selectExpr(*df.columns, *patient_cols)


def time_since_last_encounter(
    patients: DataFrame, encounters: DataFrame, as_of: date = STUDY_END
) -> DataFrame:
    """Compute the days from each patient's last visit to `as_of`, or to their death if earlier."""
    reference_dates = patients.selectExpr(
        "id AS patient_id", f"least(deathdate, {literal(as_of)}) AS reference_date"
    )
    visits = lookup_join(
        encounters.select("id", "patient_id", "start"), reference_dates, ["patient_id"]
    )
    visit_summary = visits.groupBy("patient_id").agg(
        *exprs(
            "max(IF(date(start) <= reference_date, struct(start, id), NULL)) AS latest",
            "count_if(date(start) > reference_date) AS later",
        )
    )
    return reference_dates.join(visit_summary, "patient_id", "left").selectExpr(
        "patient_id",
        "reference_date",
        "latest.id AS last_encounter_id",
        "datediff(reference_date, date(latest.start)) AS days_since",
        "zeroifnull(later) AS later_encounters",
    )


def index_visits(
    encounters: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return index visits, counting acute visits in the next `follow_up_days` as their follow-ups.

    Each index visit depends on the previous one, so selection is sequential. Only the first visit
    of a day can qualify, which limits each patient's array to one entry per day.
    """
    prior_count_expr = (
        "sum(visits) OVER (PARTITION BY patient_id ORDER BY day) - visits AS before"
    )
    patient_timelines = (
        acute_visits(encounters)
        .groupBy("patient_id", F.expr("date(encounter_start) AS day"))
        .agg(
            *exprs(
                "min(struct(encounter_start, encounter_id)) AS opener",
                "count(*) AS visits",
            )
        )
        .selectExpr(
            "patient_id", "visits", f"struct(day, opener, {prior_count_expr}) AS entry"
        )
        .groupBy("patient_id")
        .agg(*exprs("sort_array(collect_list(entry)) AS days", "sum(visits) AS visits"))
    )
    index_days_expr = f"""reduce(days, slice(days, 1, 1), (found, next) -> IF(
        datediff(next.day, element_at(found, -1).day) > {follow_up_days},
        concat(found, array(next)), found))"""
    next_prior_count_expr = (
        "lead(index.before) OVER (PARTITION BY patient_id ORDER BY number)"
    )
    return patient_timelines.selectExpr(
        "patient_id", "visits", f"posexplode({index_days_expr}) AS (number, index)"
    ).selectExpr(
        "index.opener.encounter_id",
        "patient_id",
        "index.opener.encounter_start AS index_start",
        "number + 1 AS index_number",
        f"coalesce({next_prior_count_expr}, visits) - index.before - 1 AS follow_ups",
    )


def readmissions(
    encounters: DataFrame, medications: DataFrame, within_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return each completed inpatient stay with its discharge drug count and next acute visit."""
    stays = encounters.filter(
        "encounterclass = 'inpatient' AND stop >= start"
    ).selectExpr("id AS stay_id", "patient_id", "stop AS discharge")
    fills = medications.select("id", "patient_id", "code", "start", "stop")
    # After trimming overlaps within each code, the active fill count is the distinct code count.
    trimmed_fills = materialize(
        trim_overlaps(fills, ["patient_id", "code"]).drop("code")
    )
    discharges = materialize(
        count_active(stays, trimmed_fills, ["patient_id"], "discharge", "drugs")
    )
    with_next_visit = as_of_join(
        discharges,
        acute_visits(encounters),
        ["patient_id"],
        at="discharge",
        record_order=["encounter_start", "encounter_id"],
        forward=True,
    )
    days_expr = "datediff(date(encounter_start), date(discharge))"
    return with_next_visit.selectExpr(
        "stay_id AS encounter_id",
        "patient_id",
        "drugs AS discharge_medications",
        "encounter_id AS next_encounter_id",
        f"{days_expr} AS days_to_next",
        f"({days_expr} <= {within_days}) IS TRUE AS readmitted",
    )


def vitals_before_acute_visits(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the latest value of each vital sign as of the start of every acute visit."""
    series_keys = ["patient_id", "code"]
    vitals = observations.filter(
        "category = 'vital-signs' AND value_numeric IS NOT NULL"
    )
    readings = vitals.selectExpr(
        *series_keys,
        "id AS observation_id",
        "date AS reading_date",
        "value_numeric",
        "units",
    )
    series_starts = readings.groupBy(*series_keys).agg(
        F.expr("min(reading_date) AS known_since")
    )
    visit_series = (
        lookup_join(acute_visits(encounters), series_starts, ["patient_id"])
        .filter("known_since <= encounter_start")
        .drop("known_since")
    )
    latest_readings = as_of_join(
        materialize(visit_series),
        readings,
        series_keys,
        "encounter_start",
        ["reading_date", "observation_id"],
    )
    reading_cols = ["observation_id", "reading_date", "value_numeric", "units"]
    return latest_readings.select("encounter_id", "code", "patient_id", *reading_cols)
