"""Tests that jobs give the same results on published targets and plain folders, and can share a target."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from dosewatch.plans import end_to_end, streams, updates, validation
from dosewatch.plans.catalog import list_sql_jobs, discover_jobs, load_sql_definition
from dosewatch.plans.locations import open_tables, open_target
from dosewatch.schema import CHANGE_FEEDS, TABLES
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    day,
    run_duckdb_query,
    write_tables,
)

# All streaming jobs, plus representative jobs for each way of reading a reference list or change feed.
JOBS_WITH_TARGET = [
    *(name for name in list_sql_jobs() if name.startswith("stream_")),
    "interactions_from_rules",
    "adherence_by_class_threshold",
    "drug_class_rollup",
    "medication_upsert",
    "medication_versions",
    "adherence_incremental_refresh",
    "validation_report",
    "adverse_events",
]
OUTPUTS = (
    "validation_log",
    "medication_adherence",
    "adverse_events",
    "drug_interactions",
)


def copy_inputs(source_dir: str, target_dir: Path, table_names) -> None:
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")


def test_stream_rejects_missing_or_replaced_source_table(spark, tmp_path, awkward_dir):
    source = open_target(spark, str(tmp_path / "source"), "")
    target = str(tmp_path / "target")
    with pytest.raises(FileNotFoundError, match="observations"):
        streams.stream_daily_reading_quality(spark, source.root.path, target)

    def publish_then_stream() -> None:
        with source.draft() as release:
            release.write(
                "observations", open_tables(spark, awkward_dir)["observations"]
            )
        streams.stream_daily_reading_quality(
            spark, source.root.path, target, state_partitions=3
        )

    publish_then_stream()
    assert len(list(Path(target).glob("_checkpoint/state/0/[0-9]*"))) == 3
    with pytest.raises(ValueError, match="new target"):
        publish_then_stream()


def compute_expected_review(
    data_dir: str, setting: str, sql_replacements: dict[str, str]
) -> list[tuple]:
    """Build the expected review from the SQL definitions of its three findings, substituting constants."""

    def query_by_patient(name: str) -> dict[str, list[dict]]:
        sql = load_sql_definition(name)
        for old, new in sql_replacements.items():
            sql = sql.replace(old, new)
        (columns, rows), rows_by_patient = run_duckdb_query(data_dir, sql), defaultdict(
            list
        )
        for row in rows:
            rows_by_patient[row[columns.index("patient_id")]].append(
                dict(zip(columns, row))
            )
        return rows_by_patient

    job_names = (
        "adherence_by_class_threshold",
        "adverse_events",
        "interactions_from_rules",
    )
    adherence, exposures, interactions = map(query_by_patient, job_names)
    tier_thresholds = (3, 6) if sql_replacements else (5, 10)

    def get_highest_tier(rows: list[dict]) -> str | None:
        max_concurrent = max(
            (row["concurrent_medication_count"] for row in rows), default=0
        )
        labels = (None, "low", "polypharmacy", "excessive polypharmacy")
        return labels[
            sum(max_concurrent >= threshold for threshold in (1, *tier_thresholds))
        ]

    return [
        (
            setting,
            patient_id,
            sum(
                row["adherence_status"] == "non-adherent"
                for row in adherence[patient_id]
            ),
            len({row["encounter_id"] for row in exposures[patient_id]}),
            get_highest_tier(exposures[patient_id]),
            len(interactions[patient_id]),
            len({row["rule_id"] for row in interactions[patient_id]}),
        )
        for (patient_id,) in run_duckdb_query(data_dir, "SELECT id FROM patients")[1]
    ]


def count_findings_by_subject(data_dir: str) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for name in OUTPUTS:
        for row in run_duckdb_query(data_dir, load_sql_definition(name))[1]:
            subject = f"{row[2]}:{row[3]}" if name == "validation_log" else row[0]
            counts[name, subject][row[1:]] += 1
    return counts


def test_changed_findings_match_diff_of_sql_results(spark, awkward, tmp_path):
    changes_by_feed = {name: [] for name in CHANGE_FEEDS}
    for change in awkward["medication_changes"]:
        changes_by_feed[CHANGE_FEEDS[change["change_id"] % 2]].append(change)
    source = write_tables(tmp_path / "source", awkward | changes_by_feed)
    merged = run_duckdb_query(
        write_tables(tmp_path / "one", awkward),
        load_sql_definition("medication_upsert"),
    )[1]
    corrected = write_tables(tmp_path / "corrected", awkward | {"medications": merged})
    before = count_findings_by_subject(source)
    after = count_findings_by_subject(corrected)
    expected = [
        (*key, *(counts.total() for counts in (old, new, new - old, old - new)))
        for key in before.keys() | after.keys()
        if (old := before[key]) != (new := after[key])
    ]
    assert {row[0] for row in expected} == set(OUTPUTS)
    assert_same_rows(
        end_to_end.corrections_to_findings(spark, source, source), expected
    )
    assert end_to_end.corrections_to_findings(
        spark, source, source, CHANGE_FEEDS[:1]
    ).isEmpty()
    assert_matches_sql_definition(
        open_tables(spark, source)[OUTPUTS[2]], OUTPUTS[2], corrected
    )


@pytest.mark.parametrize("order", [CHANGE_FEEDS, CHANGE_FEEDS[::-1]])
def test_upsert_is_independent_of_feed_order_and_invalidates_validation_log(
    spark, tmp_path, order
):
    def make_upsert(
        change_id: int, fill_id: int, change_day: int, description: str
    ) -> tuple:
        return (
            change_id,
            fill_id,
            "upsert",
            day(change_day),
            day(9),
            "p",
            "v",
            "c",
            description,
            day(0),
        )

    feeds = {
        "medication_changes": [
            make_upsert(1, 1, 5, "newer"),
            (2, 2, "delete", day(5), day(9)),
        ]
        + [make_upsert(3, 3, 5, "tied")],
        "manual_changes": [
            make_upsert(7, 1, 4, "older"),
            make_upsert(8, 2, 4, "revived"),
        ]
        + [make_upsert(3, 3, 5, "tied, by hand")],
    }
    folder = write_tables(tmp_path, feeds)
    validation.validation_log(spark, folder, folder)
    for feed in order:
        merged_df = updates.medication_upsert(spark, folder, folder, feed=feed)
    expected = [(1, "newer", 1), (3, "tied, by hand", 3)]
    assert_same_rows(merged_df.select("id", "description", "last_change_id"), expected)
    assert "validation_log" not in open_tables(spark, folder)
