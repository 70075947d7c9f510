"""Model training and scoring jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.functions.sql import literal
from dosewatch.models import acute_risk, lapse_risk, propensity, reason_codes, segments
from dosewatch.models.class_suggestions import suggest_classes
from dosewatch.models.classifier import load_model, save_model
from dosewatch.models.interaction_discovery import discover_interactions
from dosewatch.operators.joins import union_all
from dosewatch.plans.locations import classified_fills, open_tables, open_target
from dosewatch.sources.scratch import materialize


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split: date = lapse_risk.TRAINING_CUTOFF,
    train: bool = True,
    pending: bool = False,
) -> DataFrame:
    """Train a late-refill model on fills before `split` and score fills from that date on.

    The model is saved under `target`. If `train` is false, the saved model is loaded instead.
    If `pending` is true, fills still awaiting a refill are scored instead of labelled fills.
    """
    tables = open_tables(spark, data_dir)
    store = open_target(spark, target, "lapse-model")
    fills = materialize(
        lapse_risk.build_fill_features(tables["medications"], tables["patients"])
    )
    if train:
        model = lapse_risk.train(fills, split)
        save_model(model, store)
    else:
        model = load_model(store)
    predicate = (
        "stop IS NOT NULL AND next_start IS NULL" if pending else "lapsed IS NOT NULL"
    )
    return lapse_risk.score(
        fills.filter(f"{predicate} AND date(start) >= {literal(split)}"), model
    )


def acute_visit_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = 2024,
    training_years: int = 3,
) -> DataFrame:
    """Train an acute visit risk model on the years before `year` and score that year's cohort.

    The model is saved under `target`. If `training_years` is 0, the saved model is loaded instead.
    """
    tables = open_tables(spark, data_dir)
    store = open_target(spark, target, "visit-model")
    years = range(year - training_years, year + 1)
    cohorts = materialize(acute_risk.build_cohort_features(tables, years))
    if training_years:
        model = acute_risk.train(cohorts.filter(f"year < {year}"))
        save_model(model, store)
    else:
        model = load_model(store)
    return acute_risk.score(cohorts.filter(f"year = {year}"), model)


def reasoncode_imputation(
    spark: SparkSession, data_dir: str, split: date = reason_codes.TRAINED_UNTIL
) -> DataFrame:
    """Impute missing reason codes, and predict codes for all fills from `split` on as a holdout."""
    tables = open_tables(spark, data_dir)
    return reason_codes.impute_reason_codes(
        tables["medications"], tables["conditions"], split
    )


def patient_segments(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster patients into `k` segments by their diagnoses."""
    return segments.segment_patients(
        open_tables(spark, data_dir)["conditions"], k, seed
    )


def propensity_weights(
    spark: SparkSession,
    data_dir: str,
    drug_class: str = "NSAID",
    index_date: date = propensity.INDEX_DATE,
) -> DataFrame:
    """Compute propensity weights that balance patients exposed and unexposed to `drug_class`."""
    tables = open_tables(spark, data_dir)
    history = tables["encounters"], tables["conditions"]
    return propensity.compute_propensity_weights(
        tables["patients"], classified_fills(tables), *history, drug_class, index_date
    )


def interaction_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted drug class pairs with more acute visits than expected during concurrent use.

    Visits reported by other providers are included if the `outside_encounters` table exists.
    """
    tables = open_tables(spark, data_dir)
    sources = [name for name in ("encounters", "outside_encounters") if name in tables]
    visits = union_all(
        tables[n].select("patient_id", "start", "encounterclass") for n in sources
    )
    rules = tables["interaction_rules"]
    return discover_interactions(
        tables["patients"], visits, classified_fills(tables), rules
    )


def drug_class_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a keyword and drug class for each unclassified product, for a curator to review."""
    tables = open_tables(spark, data_dir)
    return suggest_classes(
        tables["medications"], tables["drug_keywords"], tables["drug_classes"]
    )
