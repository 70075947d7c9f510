"""Medication adherence, persistence and coverage jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses import adherence, coverage
from dosewatch.analyses.adherence import DEFAULT_POLICY, AdherencePolicy
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS, STUDY_END
from dosewatch.plans.locations import classified_fills, open_tables


def medication_adherence(
    spark: SparkSession,
    data_dir: str,
    gap_days: int = ALLOWED_GAP_DAYS,
    min_fills: int = DEFAULT_POLICY.min_fills,
    form: str = DEFAULT_POLICY.form,
) -> DataFrame:
    """Compute the longest refill gap and flag lapses, per patient and product of a given `form`."""
    tables = open_tables(spark, data_dir)
    policy = AdherencePolicy(form, gap_days, min_fills)
    return adherence.medication_adherence(
        tables["medications"], tables["patients"], policy
    )


def fill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tablet fill with the previous fill's stop date and the gap between them."""
    return adherence.fill_history(open_tables(spark, data_dir)["medications"])


def adherence_summary(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Return summary counts for the adherence analysis."""
    return adherence.summarize_adherence(
        _load_adherence_pairs(spark, data_dir, gap_days)
    )


def largest_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` longest treatment gaps."""
    return adherence.largest_gaps(_load_adherence_pairs(spark, data_dir), k)


def top_nonadherent_drugs(
    spark: SparkSession, data_dir: str, k: int = 3, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """The `k` products with the most non-adherent patients."""
    return adherence.top_nonadherent_drugs(
        _load_adherence_pairs(spark, data_dir, gap_days), k
    )


def adherence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lapses at gap thresholds ranging from one week to six months."""
    return adherence.sweep_gap_thresholds(_load_adherence_pairs(spark, data_dir))


def adherence_by_demographics(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Aggregate non-adherence by gender, race and decade of birth, with all subtotals."""
    tables = open_tables(spark, data_dir)
    policy = AdherencePolicy(gap_days=gap_days)
    return adherence.nonadherence_by_demographics(
        tables["medications"], tables["patients"], policy
    )


def adherence_by_class_threshold(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Evaluate adherence using each drug class's gap threshold, falling back to `gap_days`."""
    tables = open_tables(spark, data_dir)
    return adherence.apply_class_thresholds(
        _load_adherence_pairs(spark, data_dir),
        tables["drug_keywords"],
        tables["drug_classes"],
        gap_days,
    )


def acute_visits_during_lapses(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Return each lapse in tablet treatment with the acute visits that occurred during it."""
    tables = open_tables(spark, data_dir)
    policy = AdherencePolicy(gap_days=gap_days)
    return adherence.acute_visits_during_lapses(
        tables["medications"], tables["encounters"], policy
    )


def treatment_episodes(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Merge each patient's fills of a product into continuous treatment episodes."""
    medications = open_tables(spark, data_dir)["medications"]
    return coverage.treatment_episodes(medications, study_end=study_end)


def proportion_of_days_covered(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient, drug class and year."""
    fills = classified_fills(open_tables(spark, data_dir))
    return coverage.proportion_of_days_covered(fills, study_end)


def treatment_persistence(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Compute the survival curve of time to first discontinuation, per drug class."""
    fills = classified_fills(open_tables(spark, data_dir))
    return coverage.persistence(fills, study_end=study_end)


def monthly_class_prevalence(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Count patients on treatment and new users, per drug class and month."""
    return coverage.monthly_prevalence(
        classified_fills(open_tables(spark, data_dir)), study_end
    )


def polypharmacy_periods(
    spark: SparkSession, data_dir: str, study_end: date = STUDY_END
) -> DataFrame:
    """Find periods in which a patient was on five or more products concurrently."""
    medications = open_tables(spark, data_dir)["medications"]
    return coverage.polypharmacy_periods(medications, study_end=study_end)


def _load_adherence_pairs(
    spark: SparkSession, data_dir: str, gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    policy = AdherencePolicy(gap_days=gap_days)
    return adherence.compute_adherence_pairs(
        tables["medications"], tables["patients"], policy
    )
