"""Jobs that run the data-quality rules on the stored tables and score the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.plans.locations import open_tables, open_target
from dosewatch.quality import integrity, log, rules, scorecard


def validation_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all rules and replace the validation log. Only the stored log includes `detected_at`."""
    with open_target(spark, target, "validation").draft() as release:
        log_df = release.write(
            "validation_log", log.validation_log(open_tables(spark, data_dir))
        )
    return log_df.drop("detected_at")


def validation_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the validation log, then write the scorecard derived from it."""
    tables = open_tables(spark, data_dir)
    with open_target(spark, target, "validation").draft() as release:
        log_df = release.write("validation_log", log.validation_log(tables))
        return release.write(
            "validation_report", scorecard.validation_report(tables, log_df)
        )


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count, eligible row count and violation rate for each rule."""
    return scorecard.summarise_rule_results(open_tables(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven tables and in total."""
    return scorecard.count_table_rows(open_tables(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall quality score without writing a log."""
    return scorecard.compute_quality_score(open_tables(spark, data_dir))


def reasoncode_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reason code null rate for all fills and for active fills."""
    return scorecard.compute_reasoncode_null_rates(
        open_tables(spark, data_dir)["medications"]
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality score per table and month, to show when invalid records appeared."""
    return scorecard.compute_quality_trend(open_tables(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each not-null, length, primary key and foreign key constraint."""
    return integrity.audit_constraints(open_tables(spark, data_dir))


def encounter_patient_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event records that reference another patient's encounter."""
    return integrity.find_encounter_patient_mismatches(open_tables(spark, data_dir))


def rule_violations(
    spark: SparkSession,
    data_dir: str,
    rule: str | None = None,
    table: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Find violations, optionally filtered by rule, table or category, without writing a log."""
    return rules.find_violations(
        open_tables(spark, data_dir), rules.select_rules(rule, table, category)
    )


def missing_units_on_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab and vital-sign readings that have no unit."""
    return rule_violations(spark, data_dir, rule="missing_units_on_measurement")


def consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose dates conflict with each other or with the patient's date of death."""
    return rule_violations(spark, data_dir, category=rules.CONSISTENCY)


def plausibility_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative monetary amounts, extreme ages, and out-of-range heights or pain scores."""
    return rule_violations(spark, data_dir, category=rules.PLAUSIBILITY)
