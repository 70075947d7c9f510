"""Predict, for each fill, the risk that the next fill will be late.

To avoid leakage, features use only what was known at the fill's start: the fill itself, prior gaps
in the same treatment and across all of the patient's treatments, and age, gender and income.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from dosewatch.analyses.adherence import (
    DEFAULT_POLICY,
    FILL_ORDER,
    ADHERENCE_KEYS,
    AdherencePolicy,
    with_fill_gaps,
)
from dosewatch.functions.clinical import gap_days, years_between
from dosewatch.functions.sql import literal
from dosewatch.models.classifier import train_risk_model, with_risk
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.ordered import with_running_aggregates, previous_value, total
from dosewatch.sources.scratch import materialize

TRAINING_CUTOFF = date(2022, 1, 1)

FEATURES = {
    # Historical log odds of a lapse, smoothed towards a rate of 1 in 8 when history is sparse.
    "treatment_odds": "ln((treatment_lapses + 0.3) / (treatment_gaps - treatment_lapses + 2.1))",
    "patient_odds": "ln((patient_lapses + 0.5) / (patient_gaps - patient_lapses + 3.5))",
    "treatment_length": "log1p(treatment_gaps)",
    "is_first": "gap_days IS NULL",
    "came_late": "late",
    "supply": "log1p(greatest(datediff(date(stop), date(start)), 0))",
    "packs": "log1p(greatest(dispenses, 1))",
    "age": f"zeroifnull({years_between('birthdate', 'date(start)')}) / 10",
    "is_female": "gender <=> 'F'",
    "wealth": "log1p(greatest(income, 0))",
    "wealth_unknown": "(income > 0) IS NOT TRUE",
}


def build_fill_features(
    medications: DataFrame,
    patients: DataFrame,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each fill with its history, plus `next_start` and `lapsed` if there is a next fill."""
    fills = with_fill_gaps(medications, policy).selectExpr(
        "id",
        *ADHERENCE_KEYS,
        "start",
        "stop",
        "dispenses",
        "gap_days",
        f"(gap_days > {policy.gap_days}) IS TRUE AS late",
    )
    fills = _with_gap_counts(fills, ADHERENCE_KEYS, "treatment")
    fills = with_running_aggregates(
        materialize(fills),
        ADHERENCE_KEYS,
        FILL_ORDER,
        descending=True,
        next_start=previous_value("start"),
    )
    fills = _with_gap_counts(fills, ["patient_id"], "patient")
    demographics = patients.selectExpr(
        "id AS patient_id", "birthdate", "gender", "income"
    )
    return lookup_join(
        materialize(fills), demographics, ["patient_id"], "left"
    ).selectExpr("*", f"{gap_days('stop', 'next_start')} > {policy.gap_days} AS lapsed")


def train(fill_features: DataFrame, cutoff: date = TRAINING_CUTOFF) -> PipelineModel:
    """Train the model on fills whose outcome was known before `cutoff`."""
    labelled = fill_features.filter(
        f"lapsed IS NOT NULL AND date(next_start) < {literal(cutoff)}"
    )
    return train_risk_model(labelled, FEATURES, "lapsed")


def score(fill_features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each fill's predicted `risk` and its outcome, if known."""
    scored = with_risk(fill_features, model, FEATURES)
    return scored.selectExpr("id AS medication_id", "patient_id", "lapsed", "risk")


def _with_gap_counts(fills: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add running counts `<prefix>_gaps` and `<prefix>_lapses`, including the gap before each fill."""
    with_counts = with_running_aggregates(
        materialize(fills),
        keys,
        FILL_ORDER,
        gaps=total("int(gap_days IS NOT NULL)"),
        lapses=total("int(late)"),
    )
    return with_counts.selectExpr(
        "* EXCEPT (gaps, lapses)",
        f"gaps + int(gap_days IS NOT NULL) AS {prefix}_gaps",
        f"lapses + int(late) AS {prefix}_lapses",
    )
