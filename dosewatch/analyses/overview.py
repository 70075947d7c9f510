"""Summaries of the three main analyses: per patient, and with and without invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.adherence import (
    DEFAULT_POLICY,
    IS_NON_ADHERENT,
    AdherencePolicy,
    compute_adherence_pairs,
)
from dosewatch.analyses.exposure import MEDICATION_COUNT_COL, compute_medication_burden
from dosewatch.analyses.interactions import count_standard_interactions
from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import union_all
from dosewatch.quality.rules import drop_invalid_rows
from dosewatch.sources.folder import TableSource

_INPUT_TABLES = ("encounters", "medications", "patients")


def patient_safety_profile(
    tables: TableSource, policy: AdherencePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize adherence, acute visits, interactions and drug allergies in one row per patient."""
    encounters, medications, patients = (tables[name] for name in _INPUT_TABLES)
    current_allergies = tables["allergies"].filter(
        "category = 'medication' AND stop IS NULL"
    )
    # Union the findings and aggregate once to avoid four outer joins.
    findings = union_all(
        [
            patients.selectExpr("id AS patient_id", "gender"),
            compute_adherence_pairs(medications, patients, policy).selectExpr(
                "patient_id", f"{IS_NON_ADHERENT} AS lapsed", "max_gap_days"
            ),
            compute_medication_burden(encounters, medications, patients).select(
                "patient_id", MEDICATION_COUNT_COL
            ),
            count_standard_interactions(medications, patients).select(
                "patient_id", "pairs"
            ),
            current_allergies.selectExpr("patient_id", "code AS allergen").distinct(),
        ]
    )
    profiles = findings.groupBy("patient_id").agg(
        *exprs(
            "max(gender) AS gender",
            "count_if(lapsed) AS nonadherent_pairs",
            "max(max_gap_days) AS max_gap_days",
            f"count({MEDICATION_COUNT_COL}) AS flagged_encounters",
            f"zeroifnull(max({MEDICATION_COUNT_COL})) AS max_concurrent_medications",
            "zeroifnull(sum(pairs)) AS interaction_pairs",
            "count(pairs) AS interaction_risks",
            "count(allergen) AS drug_allergies",
        )
    )
    return profiles.filter("gender IS NOT NULL")


def findings_without_flagged_rows(tables: TableSource) -> DataFrame:
    """Compare each analysis's row and patient counts on all records and on valid records only."""
    valid_tables = {name: drop_invalid_rows(tables, name) for name in _INPUT_TABLES}
    return _count_findings(tables, "all").join(
        _count_findings(valid_tables, "clean"), "analysis"
    )


def _count_findings(tables: TableSource, suffix: str) -> DataFrame:
    encounters, medications, patients = (tables[name] for name in _INPUT_TABLES)
    # Per analysis: its aggregated result, and the number of output rows that each row represents.
    analyses = {
        "medication_adherence": (compute_adherence_pairs(medications, patients), "1"),
        "adverse_events": (
            compute_medication_burden(encounters, medications, patients),
            MEDICATION_COUNT_COL,
        ),
        "drug_interactions": (
            count_standard_interactions(medications, patients),
            "pairs",
        ),
    }
    return union_all(
        aggregated.groupBy("patient_id")
        .agg(F.expr(f"sum({row_count_expr}) AS rows"))
        .selectExpr(
            f"'{name}' AS analysis",
            f"zeroifnull(sum(rows)) AS rows_{suffix}",
            f"count(*) AS patients_{suffix}",
        )
        for name, (aggregated, row_count_expr) in analyses.items()
    )
