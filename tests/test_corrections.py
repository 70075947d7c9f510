"""Tests that corrections are idempotent and give the same result when applied incrementally."""

from __future__ import annotations

from datetime import date

from dosewatch.corrections.changes import VALUE_COLUMNS
from dosewatch.plans import streams, updates
from dosewatch.plans.catalog import load_sql_definition
from dosewatch.plans.locations import open_tables, open_target
from dosewatch.streaming.ingest import set_aside_changes
from tests.support import (
    add_file,
    assert_matches_sql_definition,
    assert_same_rows,
    day,
    run_duckdb_query,
    write_tables,
)


def test_invalid_changes_are_quarantined(spark, awkward_dir, tmp_path):
    batch_dir = str(tmp_path / "batch")
    stream_dir = str(tmp_path / "stream")
    for _ in range(2):
        merged_df = updates.medication_upsert(spark, awkward_dir, batch_dir)
        assert_matches_sql_definition(merged_df, "medication_upsert", awkward_dir)
    streams.stream_medication_upsert(spark, awkward_dir, stream_dir)

    rejected_sql = (
        f"FROM medication_changes EXCEPT ({load_sql_definition('counting_changes')})"
    )
    rejected_rows = (
        open_tables(spark, batch_dir)["rejected_changes"].drop("feed").collect()
    )
    assert_same_rows(
        [row[:-1] for row in rejected_rows],
        run_duckdb_query(awkward_dir, rejected_sql)[1],
    )
    assert {row.reason for row in rejected_rows} == {
        "unknown_op",
        "missing_required_value",
    }
    assert_same_rows(
        set_aside_changes(open_target(spark, stream_dir, "medications")), rejected_rows
    )


def test_as_of_snapshot_contains_versions_valid_on_that_date(spark, awkward_dir):
    snapshot_df = updates.medication_upsert(spark, awkward_dir, as_of=date(2025, 1, 2))
    valid_df = updates.medication_versions(spark, awkward_dir).filter(
        "(valid_from >= '2025-01-03') IS NOT TRUE AND (valid_to < '2025-01-03') IS NOT TRUE"
    )
    assert_same_rows(
        snapshot_df,
        valid_df.select("medication_id", *VALUE_COLUMNS, "change_id").collect(),
    )


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    target_dir = str(tmp_path / "target")
    changes = awkward["medication_changes"]
    for batch_id in range(2):
        batch = {"medication_changes": changes[batch_id::2]}
        batch_dir = write_tables(tmp_path / str(batch_id), awkward | batch)
        refreshed_df = updates.adherence_incremental_refresh(
            spark, batch_dir, target_dir
        )
    assert_matches_sql_definition(
        refreshed_df, "adherence_incremental_refresh", awkward_dir
    )

    tables_before = open_tables(spark, target_dir)
    replayed_df = updates.adherence_incremental_refresh(spark, awkward_dir, target_dir)
    assert open_tables(spark, target_dir) == tables_before
    assert_same_rows(replayed_df, refreshed_df.collect())


def test_reassigned_fill_recomputes_only_old_and_new_patients(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = str(tmp_path / "target")
    patient_ids = ["loses"] * 5 + ["gains"] * 4 + ["untouched"] * 5
    fills = [
        (n, patient_id, "v", "c", "Oral Tablet", day(n), day(n + 1))
        for n, patient_id in enumerate(patient_ids)
    ]
    reassignment = (1, 4, "upsert", day(99), day(99), "gains", *fills[4][2:])
    add_file(source_dir, "patients", zip(set(patient_ids)))
    add_file(source_dir, "medications", fills)
    add_file(source_dir, "medication_changes", [reassignment])

    refreshed_df = updates.adherence_incremental_refresh(
        spark, str(source_dir), target_dir
    )
    assert {row.patient_id for row in refreshed_df.collect()} == {"gains", "untouched"}
    assert_same_rows(
        open_tables(spark, target_dir)["patch_keys"], [("loses",), ("gains",)]
    )
