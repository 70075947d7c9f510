"""Checks of medication fills against the patient's allergies, diagnoses and care plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.intervals import IS_VALID_INTERVAL, join_active
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.keywords import match_keywords
from dosewatch.operators.spans import merge_spans
from dosewatch.sources.scratch import materialize

# Reaction severities, most severe first.
SEVERITIES = ("SEVERE", "MODERATE", "MILD")


def allergy_conflicts(allergies: DataFrame, medications: DataFrame) -> DataFrame:
    """Find fills that started while the patient had a recorded allergy to an ingredient."""
    when_clauses = " ".join(
        f"WHEN '{s}' IN (severity1, severity2) THEN '{s}'" for s in SEVERITIES
    )
    drug_allergies = allergies.filter(
        "category = 'medication' AND trim(description) != ''"
    ).selectExpr(
        "id AS allergy_id",
        "patient_id",
        "trim(description) AS allergen",
        "start",
        "stop",
        f"CASE {when_clauses} END AS worst_severity",
    )
    fills = medications.selectExpr(
        "id AS medication_id",
        "patient_id",
        "description AS medication",
        "start AS medication_start",
        "date(start) AS day",
    )
    allergens = materialize(drug_allergies.select("allergen").distinct())
    products = fills.select("medication").distinct()
    product_allergens = match_keywords(products, "medication", allergens, "allergen")
    candidates = lookup_join(fills, product_allergens, ["medication"])
    return join_active(
        candidates, drug_allergies, ["patient_id", "allergen"], "day"
    ).selectExpr(
        "allergy_id",
        "medication_id",
        "patient_id",
        "allergen",
        "medication",
        "medication_start",
        "worst_severity",
    )


def medication_indications(
    medications: DataFrame, conditions: DataFrame, careplans: DataFrame
) -> DataFrame:
    """Count, per product, how often a fill's stated reason matches a diagnosis or a care plan."""
    fills = medications.selectExpr(
        "id",
        "patient_id",
        "code",
        "reasoncode",
        "reasondescription",
        "date(start) AS day",
    )
    diagnoses = conditions.withColumnRenamed("code", "reasoncode")
    # Each fill contributes one base row, plus one row per matching record type.
    evidence = (
        fills.selectExpr("code", "'fill' AS kind", "reasoncode IS NOT NULL AS holds")
        .union(_find_supported_fills(fills, diagnoses, "reasoncode", "diagnosis"))
        .union(_find_supported_fills(fills, careplans, "reasondescription", "plan"))
    )
    return evidence.groupBy("code").agg(
        *exprs(
            "count_if(kind = 'fill') AS fills",
            "count_if(kind = 'fill' AND NOT holds) AS no_reason",
            "count_if(kind = 'diagnosis' AND holds) AS diagnosis_active",
            "count_if(kind = 'diagnosis' AND NOT holds) AS diagnosis_inactive",
            "count_if(kind = 'fill' AND holds) - count_if(kind = 'diagnosis') AS no_diagnosis",
            "count_if(kind = 'plan' AND holds) AS with_careplan",
        )
    )


def _find_supported_fills(
    fills: DataFrame, records: DataFrame, reason_col: str, record_type: str
) -> DataFrame:
    """Return fills that match a record on patient and reason, flagging whether one was active."""
    join_keys = ["patient_id", reason_col]
    fills_with_reason = fills.filter(f"{reason_col} IS NOT NULL").select(
        "id", "code", "day", *join_keys
    )
    is_active = "exists(spans, span -> span.first_day <= day AND day <= span.last_day)"
    return lookup_join(
        fills_with_reason, _collect_active_spans(records, join_keys), join_keys
    ).selectExpr("code", f"'{record_type}' AS kind", f"{is_active} IS TRUE AS holds")


def _collect_active_spans(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect, per key, an array of the disjoint `spans` in which a record is active.

    Array size is bounded by the number of calendar days. An inverted record (stop before start)
    yields a null span, which preserves its key but matches no date.
    """
    spans = records.selectExpr(
        *keys,
        f"IF({IS_VALID_INTERVAL}, start, NULL) AS first_day",
        f"IF({IS_VALID_INTERVAL}, nvl(stop, {literal(date.max)}), NULL) AS last_day",
    )
    merged = merge_spans(spans, keys).groupBy(*keys)
    return merged.agg(F.expr("collect_list(struct(first_day, last_day)) AS spans"))
