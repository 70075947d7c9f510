"""Data profiling jobs for stored columns and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.plans.locations import open_tables
from dosewatch.quality import profile, readings


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every stored column."""
    return profile.null_counts(open_tables(spark, data_dir))


def profile_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum length of every string column, for sizing the schema."""
    return profile.max_lengths(open_tables(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in the event tables, and how many have conflicting values."""
    return profile.count_duplicate_keys(open_tables(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, ranked by frequency."""
    return profile.value_counts(open_tables(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of every string column, to detect constant columns."""
    return profile.cardinality(open_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column. Cheap enough to run after each load."""
    return profile.approx_cardinality(open_tables(spark, data_dir))


def observation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of numeric readings, per test and unit."""
    return readings.compute_series_statistics(_load_observations(spark, data_dir))


def reading_jumps(spark: SparkSession, data_dir: str, factor: float = 4.0) -> DataFrame:
    """Find readings that changed more than `factor`-fold from the patient's previous reading."""
    return readings.find_abrupt_changes(_load_observations(spark, data_dir), factor)


def reading_outliers(
    spark: SparkSession, data_dir: str, max_score: float = 3.5
) -> DataFrame:
    """Find outliers relative to each test's median, using thresholds derived from the data."""
    return readings.find_outliers(_load_observations(spark, data_dir), max_score)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of every numeric test using approximate quantiles."""
    return readings.approx_quantiles(_load_observations(spark, data_dir))


def approx_rolling_patients(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate distinct patients per test and month over a trailing window of `months` months."""
    return readings.approx_rolling_patients(_load_observations(spark, data_dir), months)


def approx_heavy_patients(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: patients who account for more than `share` of all readings."""
    return readings.find_heavy_hitter_patients(
        _load_observations(spark, data_dir), share
    )


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["observations"]
