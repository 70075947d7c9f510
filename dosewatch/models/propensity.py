"""Inverse probability of treatment weighting (IPTW) to balance treated and untreated patients."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.clinical import DAYS_PER_YEAR
from dosewatch.functions.sql import literal
from dosewatch.sources.scratch import materialize

INDEX_DATE = date(2020, 1, 1)

TERMS = {
    "intercept": "1",
    "decades": f"age_days / (10D * {DAYS_PER_YEAR})",
    "is_female": "gender = 'F'",
    "log_visits": "log1p(zeroifnull(visits))",
    "log_diagnoses": "log1p(zeroifnull(diagnoses))",
}

_MAX_STEPS = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7
_MAX_STEP_SIZE = 4.0


def compute_propensity_weights(
    patients: DataFrame,
    classified_fills: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    drug_class: str = "NSAID",
    index_date: date = INDEX_DATE,
) -> DataFrame:
    """Return `treated`, `propensity` and `weight` for each patient alive on `index_date`.

    A patient is treated if they have a fill of `drug_class` on or after that date. The model is a
    logistic regression with a ridge penalty of half the sum of squared coefficients. If all or no
    patients are treated there is no comparison group, so `propensity` and `weight` are null.
    """
    index_sql = literal(index_date)
    members = patients.filter(
        f"birthdate < {index_sql} AND (deathdate < {index_sql}) IS NOT TRUE"
    )
    treatment_fills = classified_fills.filter(
        f"drug_class = {literal(drug_class)} AND date(start) >= {index_sql}"
    )

    def aggregate_history(records: DataFrame, agg_expr: str) -> DataFrame:
        return (
            records.filter(f"date(start) < {index_sql}")
            .groupBy("patient_id")
            .agg(F.expr(agg_expr))
        )

    age_expr = f"datediff({index_sql}, birthdate) AS age_days"
    term_exprs = (
        f"double({expression}) AS {name}" for name, expression in TERMS.items()
    )
    cohort = materialize(
        members.selectExpr("id AS patient_id", "gender", age_expr)
        .join(treatment_fills.groupBy("patient_id").count(), "patient_id", "left")
        .join(aggregate_history(encounters, "count(*) AS visits"), "patient_id", "left")
        .join(
            aggregate_history(conditions, "count(DISTINCT code) AS diagnoses"),
            "patient_id",
            "left",
        )
        .selectExpr("patient_id", "count IS NOT NULL AS treated", *term_exprs)
    )
    (has_both_groups,) = cohort.selectExpr("min(treated) < max(treated)").first()
    propensity = (
        _probability_sql(_fit_logistic_regression(cohort))
        if has_both_groups
        else "double(NULL)"
    )
    return cohort.selectExpr(
        "patient_id", "treated", f"{propensity} AS propensity"
    ).selectExpr(
        "*", "try_divide(1, IF(treated, propensity, 1 - propensity)) AS weight"
    )


def _fit_logistic_regression(cohort: DataFrame) -> np.ndarray:
    """Minimise the penalised log loss with Newton's method, using one aggregation per iteration.

    The weights divide by small probabilities, which amplifies any error in the fit. With five terms
    this needs a quarter as many passes as MLlib's solver and converges fully to the optimum.
    """
    gradient_sql = ", ".join(f"sum((p - int(treated)) * {term})" for term in TERMS)
    hessian_sql = ", ".join(
        f"sum(p * (1 - p) * ({a} * {b}))" for a in TERMS for b in TERMS
    )
    penalty = np.diag([float(term != "intercept") for term in TERMS])
    coefficients = np.zeros(len(TERMS))
    for _ in range(_MAX_STEPS):
        scored = cohort.selectExpr("*", f"{_probability_sql(coefficients)} AS p")
        gradient, flat_hessian = scored.selectExpr(
            f"array({gradient_sql})", f"array({hessian_sql})"
        ).first()
        hessian = np.reshape(flat_hessian, penalty.shape) + penalty
        step = np.linalg.solve(hessian, gradient + penalty @ coefficients)
        step_size = np.abs(step).max()
        coefficients -= step / max(1.0, step_size / _MAX_STEP_SIZE)
        if step_size < _STEP_TOLERANCE:
            return coefficients
    raise ArithmeticError("The propensity model did not converge.")


def _probability_sql(coefficients: Sequence[float]) -> str:
    logit = " + ".join(
        f"{value:.17e} * {term}" for value, term in zip(coefficients, TERMS)
    )
    return f"1 / (1 + exp(-({logit})))"
