"""Jobs that analyze emergency and inpatient visits and the associated medications."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses import coverage, exposure, signals, visits
from dosewatch.functions.clinical import ACUTE_CLASSES, POLYPHARMACY_TIERS, STUDY_END
from dosewatch.plans.locations import classified_fills, open_tables


def adverse_events(
    spark: SparkSession,
    data_dir: str,
    visit_classes: tuple[str, ...] = ACUTE_CLASSES,
    tiers: tuple[int, int] = POLYPHARMACY_TIERS,
) -> DataFrame:
    """Return the active medications and polypharmacy tier at the start of each acute visit."""
    return exposure.adverse_events(*_load_inputs(spark, data_dir), visit_classes, tiers)


def adverse_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts of medication exposure at acute visits."""
    return exposure.summarize_burden(
        exposure.compute_medication_burden(*_load_inputs(spark, data_dir))
    )


def severity_distribution(
    spark: SparkSession,
    data_dir: str,
    visit_classes: tuple[str, ...] = ACUTE_CLASSES,
    tiers: tuple[int, int] = POLYPHARMACY_TIERS,
) -> DataFrame:
    """Count the acute visits in each polypharmacy tier."""
    burden = exposure.compute_medication_burden(
        *_load_inputs(spark, data_dir), tiers, visit_classes
    )
    return exposure.severity_distribution(burden)


def top_implicated_drugs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` products most often active at acute visits."""
    return exposure.top_implicated_drugs(*_load_inputs(spark, data_dir), k)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of flagged visits, stratified by tier, for manual review."""
    return exposure.sample_per_tier(
        exposure.compute_medication_burden(*_load_inputs(spark, data_dir)), size, seed
    )


def drug_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acute visit reasons that are disproportionately reported for a drug class."""
    tables = open_tables(spark, data_dir)
    acute_visits = exposure.get_registered_acute_visits(
        tables["encounters"], tables["patients"], "reasondescription"
    )
    return signals.drug_event_signals(acute_visits, classified_fills(tables))


def frequent_drug_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug class combinations that many patients had active together at an acute visit."""
    tables = open_tables(spark, data_dir)
    acute_visits = exposure.get_registered_acute_visits(
        tables["encounters"], tables["patients"]
    )
    return signals.frequent_combinations(acute_visits, classified_fills(tables))


def acute_visit_rates(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Compute acute visits per 1,000 patient-years on each drug class."""
    tables = open_tables(spark, data_dir)
    return coverage.acute_visit_rates(
        classified_fills(tables), tables["encounters"], study_end
    )


def readmissions(
    spark: SparkSession, data_dir: str, within_days: int = visits.FOLLOW_UP_DAYS
) -> DataFrame:
    """Return each stay's medication burden at discharge and whether an acute visit followed."""
    tables = open_tables(spark, data_dir)
    return visits.readmissions(tables["encounters"], tables["medications"], within_days)


def index_acute_visits(
    spark: SparkSession, data_dir: str, follow_up_days: int = visits.FOLLOW_UP_DAYS
) -> DataFrame:
    """Group acute visits into index events and their follow-up visits."""
    return visits.index_visits(
        open_tables(spark, data_dir)["encounters"], follow_up_days
    )


def vitals_before_acute_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each vital sign as of each acute visit."""
    tables = open_tables(spark, data_dir)
    return visits.vitals_before_acute_visits(
        tables["encounters"], tables["observations"]
    )


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return tables["encounters"], tables["medications"], tables["patients"]
