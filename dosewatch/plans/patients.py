"""Patient-level jobs: summaries, study cohorts and population analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses import cohorts, overview, population, visits
from dosewatch.analyses.adherence import AdherencePolicy
from dosewatch.analyses.interactions import count_standard_interactions
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS, STUDY_END
from dosewatch.plans.locations import classified_fills, open_tables


def patient_safety_profile(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Return one row per patient with lapses, acute visits, interactions and drug allergies."""
    policy = AdherencePolicy(gap_days=gap_days)
    return overview.patient_safety_profile(open_tables(spark, data_dir), policy)


def findings_without_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the three analyses change when records that fail validation are excluded."""
    return overview.findings_without_flagged_rows(open_tables(spark, data_dir))


def time_since_last_encounter(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute days since each patient's last visit, excluding visits recorded after death."""
    tables = open_tables(spark, data_dir)
    return visits.time_since_last_encounter(
        tables["patients"], tables["encounters"], as_of
    )


def new_user_cohort(
    spark: SparkSession, data_dir: str, history_days: int = 365
) -> DataFrame:
    """Select patients new to a drug class after `history_days` on record, with baseline covariates."""
    tables = open_tables(spark, data_dir)
    input_dfs = (
        tables[name] for name in ("patients", "encounters", "conditions", "careplans")
    )
    return cohorts.build_new_user_cohort(
        classified_fills(tables), *input_dfs, history_days
    )


def matched_controls(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Match each patient with a drug interaction to a comparable control without one."""
    tables = open_tables(spark, data_dir)
    cases = count_standard_interactions(tables["medications"], tables["patients"])
    return cohorts.match_controls(cases, tables["patients"], seed)


def self_controlled_visit_rates(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Compare the same patients' acute visit rates while exposed and unexposed, per drug class."""
    tables = open_tables(spark, data_dir)
    return cohorts.self_controlled_rates(
        classified_fills(tables), tables["patients"], tables["encounters"], study_end
    )


def lab_change_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lab values just before and just after patients first start a drug class."""
    tables = open_tables(spark, data_dir)
    return cohorts.lab_change_after_start(
        classified_fills(tables), tables["observations"]
    )


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, min_patients: int = 3
) -> DataFrame:
    """Find pairs of diagnoses that co-occur in patients, with their lift over chance."""
    return population.comorbidity_pairs(
        open_tables(spark, data_dir)["conditions"], min_patients
    )


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that are likely duplicates of the same person."""
    return population.cluster_duplicate_patients(
        open_tables(spark, data_dir)["patients"]
    )
