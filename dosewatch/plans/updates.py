"""Jobs that apply the `medication_changes` and `manual_changes` change feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses.adherence import AdherencePolicy
from dosewatch.corrections import changes, refresh
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS
from dosewatch.functions.sql import literal
from dosewatch.plans.locations import open_tables, open_target


def medication_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = date.max,
    feed: str = "medication_changes",
) -> DataFrame:
    """Upsert a change feed and publish the medications table along with any unapplied messages.

    Changes after `as_of` are excluded, giving a point-in-time snapshot of the table.
    """
    tables = open_tables(spark, data_dir)
    messages = tables[feed].filter(f"date(changed_at) <= {literal(as_of)}")
    with open_target(spark, target, "medications").draft() as release:
        return changes.apply_feeds(tables, {feed: messages}, release)


def medication_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every version of each medication record, so that past findings can be reproduced."""
    tables = open_tables(spark, data_dir)
    with open_target(spark, target, "versions").draft() as release:
        history = changes.build_version_history(
            tables["medications"], tables["medication_changes"]
        )
        return release.write("medication_versions", history)


def adherence_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    gap_days: int = ALLOWED_GAP_DAYS,
) -> DataFrame:
    """Refresh stored adherence results, recomputing only patients affected by the change feed.

    The first run for a target stores baseline results from the uncorrected table before refreshing.
    """
    tables = open_tables(spark, data_dir)
    results = open_target(spark, target, "adherence")
    medications = tables["medications"]
    patients = tables["patients"]
    if not results.published():
        refresh.store_adherence(medications, patients, results)
    refresh.refresh_adherence(
        medications, tables["medication_changes"], patients, results
    )
    return AdherencePolicy(gap_days=gap_days).rejudge(
        refresh.get_adherence_table(results).read()
    )
