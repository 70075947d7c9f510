"""Streaming jobs that process all available input, then return their output table.

Rerunning a job with the same `target` resumes the stream and processes only new files.
`max_files` limits the number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses.adherence import AdherencePolicy
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS
from dosewatch.plans.locations import open_tables, open_target
from dosewatch.streaming import adherence, alerts, ingest, quality
from dosewatch.streaming.runner import MicroBatchConfig, read_table_stream


def stream_observation_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append incoming observation files to a typed table, quarantining invalid records."""
    output = open_target(spark, target, "readings")
    ingest.load_observation_files(
        open_tables(spark, data_dir), output
    ).awaitTermination()
    return ingest.loaded_observations(output)


def stream_medication_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert the streaming change feed into a copy of the medications table."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "medications")
    feed = read_table_stream(
        tables, "medication_changes", output.root, MicroBatchConfig(max_files)
    )
    ingest.upsert_medication_changes(
        feed, tables["medications"], output
    ).awaitTermination()
    return ingest.current_medications(output)


def stream_validation_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Validate incoming readings and visits. Only the stored log includes `detected_at`."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "validation").root
    streams = {
        name: read_table_stream(tables, name, output, MicroBatchConfig(max_files))
        for name in ("observations", "encounters")
    }
    quality.log_violations(streams, tables["patients"], output).awaitTermination()
    return quality.logged_violations(output).drop("detected_at")


def stream_daily_reading_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain a daily scorecard of incoming readings: volume, duplicates and missing units."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "scorecard")
    readings = read_table_stream(
        tables, "observations", output.root, MicroBatchConfig(max_files)
    )
    query = quality.score_daily_readings(
        readings, output, state_partitions=state_partitions
    )
    query.awaitTermination()
    return quality.daily_scorecard(output)


def stream_adverse_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Report the patient's medication burden for each incoming acute visit."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "alerts")
    visits = read_table_stream(
        tables, "encounters", output.root, MicroBatchConfig(max_files)
    )
    query = alerts.alert_on_acute_visits(
        visits, tables["medications"], tables["patients"], output
    )
    query.awaitTermination()
    return alerts.read_visit_alerts(output)


def stream_interaction_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Emit an alert when an incoming fill overlaps a previously seen interacting fill."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "alerts")
    fills = read_table_stream(
        tables, "medications", output.root, MicroBatchConfig(max_files)
    )
    keywords = tables["drug_keywords"]
    rules = tables["interaction_rules"]
    alerts.alert_on_interactions(fills, keywords, rules, output).awaitTermination()
    return alerts.read_interaction_alerts(output)


def stream_adherence(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    gap_days: int = ALLOWED_GAP_DAYS,
) -> DataFrame:
    """Update each patient's adherence status from incoming fills, including late-arriving ones."""
    tables = open_tables(spark, data_dir)
    output = open_target(spark, target, "adherence")
    fills = read_table_stream(
        tables, "medications", output.root, MicroBatchConfig(max_files)
    )
    policy = AdherencePolicy(gap_days=gap_days)
    adherence.track_adherence(
        fills, tables["patients"], output, policy=policy
    ).awaitTermination()
    return policy.rejudge(adherence.read_current_adherence(output))
