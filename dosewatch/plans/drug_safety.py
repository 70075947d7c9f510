"""Drug safety jobs: classification, indications, interactions and allergy conflicts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses import coverage, drugs, interactions, prescribing
from dosewatch.analyses.exposure import get_registered_acute_visits
from dosewatch.functions.clinical import STUDY_END
from dosewatch.plans.locations import classified_fills, open_tables


def drug_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping fills whose classes interact, using the built-in list."""
    tables = open_tables(spark, data_dir)
    return interactions.drug_interactions(tables["medications"], tables["patients"])


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interacting pairs and affected patients, per risk and overall."""
    tables = open_tables(spark, data_dir)
    counts = interactions.count_standard_interactions(
        tables["medications"], tables["patients"]
    )
    return interactions.summarize_interactions(counts)


def interactions_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interacting pairs of overlapping fills, using the curated keyword and rule tables."""
    tables = open_tables(spark, data_dir)
    rules = tables["interaction_rules"]
    return interactions.interactions_from_rules(classified_fills(tables), rules)


def interaction_exposure_days(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Count distinct days of exposure per patient and interaction."""
    tables = open_tables(spark, data_dir)
    rules = tables["interaction_rules"]
    return coverage.interaction_exposure_days(
        classified_fills(tables), rules, study_end
    )


def acute_visits_during_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acute visits that began while two interacting products were both active."""
    tables = open_tables(spark, data_dir)
    visits = get_registered_acute_visits(tables["encounters"], tables["patients"])
    rules = tables["interaction_rules"]
    return interactions.visits_during_interactions(
        visits, classified_fills(tables), rules
    )


def therapeutic_duplication(
    spark: SparkSession, data_dir: str, min_days: int = 14, study_end: date = STUDY_END
) -> DataFrame:
    """Find periods of at least `min_days` in which a patient had multiple products of one class."""
    fills = classified_fills(open_tables(spark, data_dir))
    return coverage.therapeutic_duplication(fills, min_days, study_end)


def allergy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills that started while the patient had a recorded allergy to an ingredient."""
    tables = open_tables(spark, data_dir)
    return prescribing.allergy_conflicts(tables["allergies"], tables["medications"])


def medication_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a fill's indication matches a diagnosis and a care plan, per product."""
    tables = open_tables(spark, data_dir)
    return prescribing.medication_indications(
        tables["medications"], tables["conditions"], tables["careplans"]
    )


def medication_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fill with its keyword-matched `drug_class`, or null if none matches."""
    tables = open_tables(spark, data_dir)
    fills = tables["medications"]
    classified = drugs.with_drug_class(
        fills, tables["drug_keywords"], keep_unclassified=True
    )
    return classified.select(*fills.columns, "drug_class")


def codes_per_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product codes for each ingredient keyword that occurs in the data."""
    tables = open_tables(spark, data_dir)
    return drugs.codes_per_ingredient(tables["medications"], tables["drug_keywords"])


def medication_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes that were recoded and relabelled over time into families."""
    return drugs.group_code_families(open_tables(spark, data_dir)["medications"])


def drug_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fill and patient counts through every level of the drug class hierarchy."""
    tables = open_tables(spark, data_dir)
    return drugs.roll_up_drug_classes(classified_fills(tables), tables["drug_classes"])
