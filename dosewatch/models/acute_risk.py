"""Predict the risk that a patient has an emergency or inpatient visit in the coming year.

Each year's cohort contains all patients alive on January 1. To avoid leakage, features use only
records that started before that date, and later stop dates are treated as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from dosewatch.functions.clinical import is_acute, years_between
from dosewatch.functions.sql import exprs, literals
from dosewatch.models.classifier import train_risk_model, with_risk
from dosewatch.operators.joins import union_all
from dosewatch.sources.folder import TableSource

_BEFORE_YEAR_FILTER = "began < year"
_PREVIOUS_YEAR_FILTER = "began = year - 1"
_ONGOING_FILTER = "began < year AND (ended < year) IS NOT TRUE"
_COUNT_FILTERS = {
    "acute_ever": f"kind = 'acute' AND {_BEFORE_YEAR_FILTER}",
    "acute_recent": f"kind = 'acute' AND {_PREVIOUS_YEAR_FILTER}",
    "routine_ever": f"kind = 'routine' AND {_BEFORE_YEAR_FILTER}",
    "routine_recent": f"kind = 'routine' AND {_PREVIOUS_YEAR_FILTER}",
    "fills_recent": f"kind = 'fill' AND {_PREVIOUS_YEAR_FILTER}",
    "fills_ongoing": f"kind = 'fill' AND {_ONGOING_FILTER}",
    "diagnoses_ever": f"kind = 'diagnosis' AND {_BEFORE_YEAR_FILTER}",
    "diagnoses_ongoing": f"kind = 'diagnosis' AND {_ONGOING_FILTER}",
}

FEATURES = {
    "age": f"{years_between('birthdate', 'make_date(year, 1, 1)')} / 10",
    "is_female": "gender = 'F'",
    **{f"log_{name}": f"log1p(zeroifnull({name}))" for name in _COUNT_FILTERS},
}


def build_cohort_features(tables: TableSource, years: Iterable[int]) -> DataFrame:
    """Return one row per `year` and cohort member, with history counts and `had_acute_visit`."""
    year_expr = f"explode(array({literals(years)})) AS year"
    kind_exprs = {
        "encounters": f"IF({is_acute()}, 'acute', 'routine')",
        "medications": "'fill'",
        "conditions": "'diagnosis'",
    }
    records = union_all(
        tables[name].selectExpr(
            "patient_id",
            f"{kind_expr} AS kind",
            "year(start) AS began",
            "year(stop) AS ended",
        )
        for name, kind_expr in kind_exprs.items()
    )
    count_exprs = (
        f"sum(IF({predicate}, count, 0)) AS {name}"
        for name, predicate in _COUNT_FILTERS.items()
    )
    histories = (
        records.groupBy(*records.columns)
        .count()
        .selectExpr("*", year_expr)
        .groupBy("patient_id", "year")
        .agg(
            *exprs(*count_exprs, "bool_or(kind = 'acute' AND began = year) AS visited")
        )
    )
    members = (
        tables["patients"]
        .selectExpr("id AS patient_id", "birthdate", "deathdate", "gender", year_expr)
        .filter("year(birthdate) < year AND (year(deathdate) < year) IS NOT TRUE")
    )
    return members.join(histories, ["patient_id", "year"], "left").selectExpr(
        "* EXCEPT (deathdate, visited)", "visited IS TRUE AS had_acute_visit"
    )


def train(cohorts: DataFrame) -> PipelineModel:
    """Train the model on cohorts from completed years."""
    return train_risk_model(cohorts, FEATURES, "had_acute_visit")


def score(cohort: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each cohort member's predicted `risk` and whether they had an acute visit that year."""
    scored = with_risk(cohort, model, FEATURES)
    return scored.select("patient_id", "had_acute_visit", "risk")
