"""Medication adherence, based on refill gaps for products taken at home.

A gap is the number of calendar days from the previous fill's stop to the current fill's start. It
can be negative, and is null if the previous fill is open-ended. A patient-medication pair groups a
patient's fills by code and description, and is classified by its maximum gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.drugs import with_drug_class
from dosewatch.analyses.visits import acute_visits
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS, adherence_status, gap_days
from dosewatch.functions.sql import aggregate_to_rows, exprs, literal
from dosewatch.operators.intervals import count_points
from dosewatch.operators.ordered import (
    with_running_aggregates,
    previous_value,
    top_k_rows,
)
from dosewatch.sources.scratch import materialize

ADHERENCE_KEYS = ["patient_id", "code"]
FILL_ORDER = ["start", "id"]
ADHERENCE_SCHEMA = (
    "patient_id string, code string, medication string, "
    "total_fills bigint, max_gap_days int, adherence_status string"
)
IS_NON_ADHERENT = "adherence_status = 'non-adherent'"


@dataclass(frozen=True)
class AdherencePolicy:
    """Gap threshold and inclusion criteria for the adherence analysis.

    Injections and gels are given intermittently, and a small number of fills may be unrelated
    courses, so by default only oral tablets with five or more fills are evaluated.
    """

    form: str = "oral tablet"
    gap_days: int = ALLOWED_GAP_DAYS
    min_fills: int = 5

    def fills_in_scope(self, medications: DataFrame) -> DataFrame:
        return medications.filter(
            f"contains(lower(description), lower({literal(self.form)}))"
        )

    def rejudge(self, pairs: DataFrame) -> DataFrame:
        """Recompute `adherence_status` with this policy's threshold, replacing the stored value."""
        status = adherence_status("max_gap_days", self.gap_days)
        return pairs.withColumn("adherence_status", F.expr(status))


DEFAULT_POLICY = AdherencePolicy()


def with_fill_gaps(
    medications: DataFrame, policy: AdherencePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope fills with `previous_stop` and `gap_days`, breaking ties on start by id."""
    fills = policy.fills_in_scope(medications)
    lagged = with_running_aggregates(
        fills, ADHERENCE_KEYS, FILL_ORDER, previous_stop=previous_value("stop")
    )
    return lagged.selectExpr("*", f"{gap_days('previous_stop', 'start')} AS gap_days")


def fill_history(
    medications: DataFrame, policy: AdherencePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each in-scope fill with the previous fill's stop and the gap between them."""
    return with_fill_gaps(medications, policy).selectExpr(
        "id AS medication_id",
        *ADHERENCE_KEYS,
        "description",
        "start",
        "previous_stop",
        "gap_days",
    )


def compute_adherence_pairs(
    medications: DataFrame,
    patients: DataFrame,
    policy: AdherencePolicy = DEFAULT_POLICY,
    patient_exprs: Sequence[str] = (),
) -> DataFrame:
    """Compute adherence for each patient-medication pair, for registered patients only.

    `patient_exprs` are SQL expressions over `patients` to append as extra columns.
    """
    refills = with_fill_gaps(medications, policy).filter("gap_days IS NOT NULL")
    gaps = refills.selectExpr(
        *ADHERENCE_KEYS, "description", "1 AS gaps", "gap_days AS worst_gap"
    )
    return classify_adherence(gaps, patients, policy, patient_exprs)


def classify_adherence(
    gaps: DataFrame,
    patients: DataFrame,
    policy: AdherencePolicy,
    patient_exprs: Sequence[str] = (),
) -> DataFrame:
    """Classify pairs from partial aggregates of gap count (`gaps`) and maximum gap (`worst_gap`).

    `total_fills` is the gap count plus one, so it excludes refills with a null gap.
    """
    pairs = (
        gaps.groupBy(*ADHERENCE_KEYS, F.expr("description AS medication"))
        .agg(*exprs("sum(gaps) + 1 AS total_fills", "max(worst_gap) AS max_gap_days"))
        .filter(f"total_fills >= {policy.min_fills} AND max_gap_days IS NOT NULL")
        .selectExpr(
            "*",
            f"{adherence_status('max_gap_days', policy.gap_days)} AS adherence_status",
        )
    )
    return pairs.join(
        patients.selectExpr("id AS patient_id", *patient_exprs), "patient_id"
    )


def medication_adherence(
    medications: DataFrame,
    patients: DataFrame,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each evaluated pair with its maximum gap and status, largest gaps first."""
    pairs = compute_adherence_pairs(medications, patients, policy, ["gender"])
    # Most pairs share a few small gap values, so also sort by patient_id to avoid partition skew.
    return pairs.selectExpr(
        "patient_id",
        "gender",
        "medication",
        "total_fills",
        "max_gap_days",
        "adherence_status",
    ).orderBy(F.desc("max_gap_days"), "patient_id")


def summarize_adherence(pairs: DataFrame) -> DataFrame:
    """Return a single-row summary of adherence counts."""
    per_patient = pairs.groupBy("patient_id").agg(
        *exprs("count(*) AS judged", f"count_if({IS_NON_ADHERENT}) AS lapsed")
    )
    return per_patient.selectExpr(
        "zeroifnull(sum(judged)) AS pairs",
        "count(*) AS patients",
        "zeroifnull(sum(judged - lapsed)) AS adherent_pairs",
        "zeroifnull(sum(lapsed)) AS nonadherent_pairs",
        "count_if(lapsed > 0) AS patients_with_lapse",
    )


def largest_gaps(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` pairs with the longest gaps."""
    detail_cols = ["patient_id", "medication", "total_fills"]
    return top_k_rows(
        pairs.select(*detail_cols, "max_gap_days"), k, "-max_gap_days", *detail_cols
    )


def top_nonadherent_drugs(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` products with the most non-adherent patients."""
    by_medication = pairs.filter(IS_NON_ADHERENT).groupBy("medication")
    counts = by_medication.agg(
        F.expr("count(DISTINCT patient_id) AS nonadherent_patients")
    )
    return top_k_rows(counts, k, "-nonadherent_patients", "medication")


def sweep_gap_thresholds(
    pairs: DataFrame, thresholds: Sequence[int] = (7, 14, 30, 60, 90, 180)
) -> DataFrame:
    """Count non-adherent pairs and patients at each gap threshold in a single pass."""
    lapse_exprs = (
        f"count_if(max_gap_days > {threshold}) AS `over {threshold}`"
        for threshold in thresholds
    )
    per_patient = pairs.groupBy("patient_id").agg(
        *exprs("count(*) AS judged", *lapse_exprs)
    )
    row_exprs = (
        f"{threshold} AS gap_limit, zeroifnull(sum(judged)) AS pairs,"
        f" zeroifnull(sum(`over {threshold}`)) AS nonadherent_pairs,"
        f" count_if(`over {threshold}` > 0) AS patients_with_lapse"
        for threshold in thresholds
    )
    return aggregate_to_rows(per_patient, row_exprs)


def nonadherence_by_demographics(
    medications: DataFrame,
    patients: DataFrame,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate non-adherence over a cube of gender, race and birth decade; null marks a total."""
    patient_exprs = [
        "gender",
        "race",
        "int(floor(year(birthdate), -1)) AS birth_decade",
    ]
    dimensions = ["gender", "race", "birth_decade"]
    return (
        compute_adherence_pairs(medications, patients, policy, patient_exprs)
        .groupBy("patient_id", *dimensions)
        .agg(*exprs("count(*) AS judged", f"count_if({IS_NON_ADHERENT}) AS lapsed"))
        .cube(*dimensions)
        .agg(
            *exprs(
                "sum(judged) AS pairs",
                "count(*) AS patients",
                "sum(lapsed) AS nonadherent_pairs",
                "sum(lapsed) / sum(judged) AS nonadherent_share",
            )
        )
    )


def apply_class_thresholds(
    pairs: DataFrame,
    drug_keywords: DataFrame,
    drug_classes: DataFrame,
    default_gap_days: int = ALLOWED_GAP_DAYS,
) -> DataFrame:
    """Classify each pair by its drug class's gap threshold to avoid flagging as-needed drugs."""
    max_gaps = pairs.selectExpr(
        *ADHERENCE_KEYS, "medication AS description", "max_gap_days"
    )
    classified = with_drug_class(
        materialize(max_gaps), drug_keywords, keep_unclassified=True
    )
    thresholds = drug_classes.select("drug_class", "allowed_gap_days")
    threshold_expr = f"nvl(allowed_gap_days, {default_gap_days})"
    return classified.join(thresholds, "drug_class", "left").selectExpr(
        *ADHERENCE_KEYS,
        "description AS medication",
        "drug_class",
        "max_gap_days",
        f"{threshold_expr} AS allowed_gap_days",
        f"{adherence_status('max_gap_days', threshold_expr)} AS adherence_status",
    )


def acute_visits_during_lapses(
    medications: DataFrame,
    encounters: DataFrame,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each lapse, count the acute visits that started strictly between its two fills."""
    late_fills = with_fill_gaps(medications, policy).filter(
        f"gap_days > {policy.gap_days}"
    )
    lapses = late_fills.selectExpr(
        "id AS medication_id",
        *ADHERENCE_KEYS,
        "previous_stop AS lapse_start",
        "start AS lapse_end",
        "gap_days",
    )
    lapse_intervals = materialize(lapses).selectExpr(
        "*",
        "lapse_start + INTERVAL 1 MICROSECOND AS start",
        "lapse_end - INTERVAL 1 MICROSECOND AS stop",
    )
    counts = count_points(
        lapse_intervals,
        acute_visits(encounters),
        ["patient_id"],
        "encounter_start",
        by=lapses.columns,
    )
    return counts.withColumnsRenamed(
        {"points": "acute_visits", "first_point": "first_visit_start"}
    )
