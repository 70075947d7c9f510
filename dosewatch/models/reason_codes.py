"""Impute the indication for fills with no reason code.

This is a count-based backoff model over the training fills. It uses the first available of:

1. the patient's most recent reason code for this product;
2. among the patient's diagnoses, the one for which the product is most often prescribed;
3. the product's most frequent reason code;
4. the most frequent reason code overall.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import literal
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import SizedTable, materialize, materialize_with_size

TRAINED_UNTIL = date(2023, 1, 1)

_TREATMENT_KEYS = ["patient_id", "code"]
DIAGNOSIS_COUNT_THRESHOLD = 40


def impute_reason_codes(
    medications: DataFrame, conditions: DataFrame, cutoff: date = TRAINED_UNTIL
) -> DataFrame:
    """Train on fills that have a reason code and started before `cutoff`, then predict the rest."""
    is_training = f"reasoncode IS NOT NULL AND date(start) < {literal(cutoff)}"
    training_fills = medications.filter(is_training)
    scoring_fills = medications.filter(f"NOT ({is_training})")
    indication_counts = materialize_with_size(
        training_fills.groupBy("code", "reasoncode").count()
    )
    treatments = materialize(scoring_fills.select(*_TREATMENT_KEYS).distinct())

    latest_reasons = training_fills.groupBy(*_TREATMENT_KEYS).agg(
        F.expr("max_by(reasoncode, (start, id)) AS habit")
    )
    diagnosis_matches = _match_diagnosed_indications(
        treatments, indication_counts, conditions
    )
    reason_counts = indication_counts.rows.groupBy("reasoncode").agg(
        F.expr("sum(count) AS count")
    )
    fallback_reason = _get_most_frequent_reason(reason_counts, [], "_")
    candidates = treatments.join(latest_reasons, _TREATMENT_KEYS, "left").join(
        _get_most_frequent_reason(diagnosis_matches, _TREATMENT_KEYS, "diagnosed"),
        _TREATMENT_KEYS,
        "left",
    )
    predictions = candidates.join(
        _get_most_frequent_reason(indication_counts.rows, ["code"], "usual"),
        "code",
        "left",
    ).select(
        *_TREATMENT_KEYS,
        F.coalesce("habit", "diagnosed", "usual", fallback_reason.scalar()).alias(
            "predicted_reasoncode"
        ),
    )
    fills = scoring_fills.selectExpr(
        "id AS medication_id", *_TREATMENT_KEYS, "reasoncode"
    )
    return lookup_join(fills, predictions, _TREATMENT_KEYS).drop(*_TREATMENT_KEYS)


def _match_diagnosed_indications(
    treatments: DataFrame, indication_counts: SizedTable, conditions: DataFrame
) -> DataFrame:
    """Join each treatment to its product's indications that match the patient's diagnoses.

    Most patients have few diagnoses, so diagnoses are joined first. For patients with many, such
    as shared records, the product's indications are joined first to limit fan-out.
    """
    diagnoses = conditions.selectExpr("patient_id", "code AS reasoncode").distinct()
    has_many_expr = f"count(*) OVER (PARTITION BY patient_id) > {DIAGNOSIS_COUNT_THRESHOLD} AS has_many"
    diagnoses = materialize(diagnoses.selectExpr("*", has_many_expr))
    regular = diagnoses.filter("NOT has_many")
    skewed = diagnoses.filter("has_many")
    by_diagnosis = lookup_join(
        treatments.join(regular, "patient_id"),
        indication_counts,
        ["code", "reasoncode"],
    )
    by_indication = lookup_join(
        treatments.join(skewed, "patient_id", "left_semi"), indication_counts, ["code"]
    )
    return by_diagnosis.unionByName(
        by_indication.join(skewed, ["patient_id", "reasoncode"])
    )


def _get_most_frequent_reason(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the reason code with the highest `count` per key, breaking ties by smallest code."""
    return counts.groupBy(*keys).agg(
        F.expr(f"min((-count, reasoncode)).reasoncode AS {output_col}")
    )
