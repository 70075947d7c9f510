"""Tests that streams match their batch definitions after each run, across restarts and crashes."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dosewatch.plans import streams
from dosewatch.plans.catalog import discover_jobs
from dosewatch.plans.locations import open_target
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import scratch_scope
from dosewatch.streaming import ingest
from dosewatch.streaming.history import HistoryTable, StaticTable
from tests.support import (
    add_file,
    assert_matches_sql_definition,
    assert_same_rows,
    day,
    run_duckdb_query,
    measure_rows_read_by_tasks,
    write_deliveries,
)

STREAMED_TABLES = {
    "stream_medication_upsert": ["medication_changes"],
    "stream_validation_log": ["observations", "encounters"],
    "stream_daily_reading_quality": ["observations"],
    "stream_adverse_events": ["encounters"],
    "stream_interaction_alerts": ["medications"],
    "stream_adherence": ["medications"],
}


def arrive_in_parts(spark, name: str, tables: dict, folder: Path) -> None:
    """Stream randomly ordered rows as four files over three runs, checking each run's result."""
    source = folder / "source"
    target = str(folder / "target")
    rng = random.Random(0)
    streamed = {t: rng.sample(tables[t], len(tables[t])) for t in STREAMED_TABLES[name]}
    for table in tables.keys() - streamed.keys():
        add_file(source, table, tables[table])
    for parts in ([0, 1], [2, 3], []):
        for table, rows in streamed.items():
            for part in parts:
                add_file(source, table, rows[part::4])
        result_df = discover_jobs()[name](spark, str(source), target, max_files=1)
        assert_matches_sql_definition(result_df, name, str(source))


@pytest.fixture(scope="module")
def runs(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        return {
            name: pool.submit(
                arrive_in_parts, spark, name, awkward, tmp_path_factory.mktemp(name)
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_regardless_of_order_and_batching(runs, name):
    runs[name].result()


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    "name", ["stream_interaction_alerts", "stream_daily_reading_quality"]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name, published
):
    original_touch = Folder.touch

    def crash_on_publish(folder: Folder, marker: str) -> None:
        is_release = folder.path.endswith("_published")
        if published or not is_release:
            original_touch(folder, marker)
        if is_release:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "touch", crash_on_publish)
        discover_jobs()[name](spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(
        discover_jobs()[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir
    )


def test_late_fills_update_then_remove_adherence_record(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    add_file(source, "patients", [{"id": "p"}])

    def stream_fills(*fills: tuple) -> list:
        rows = [
            (n, "p", "v", "c", text, day(n), stop and day(stop))
            for text, n, stop in fills
        ]
        add_file(source, "medications", rows)
        return [
            row[3:]
            for row in streams.stream_adherence(spark, str(source), target).collect()
        ]

    initial_fills = [
        ("Oral Tablet", start, start + 30) for start in (0, 30, 60, 90, 200)
    ]
    assert stream_fills(*initial_fills) == [(5, 80, "non-adherent")]
    assert stream_fills(("Other Oral Tablet", 120, 195)) == [(5, 5, "adherent")]
    assert stream_fills(("Other Oral Tablet", 199, None)) == []


def test_observation_load_ingests_new_files_and_quarantines_invalid_records(
    spark, awkward, awkward_dir, tmp_path
):
    source = tmp_path / "export"
    target = str(tmp_path / "target")
    for parity in (1, 0):
        write_deliveries(
            source, [row for row in awkward["export_lines"] if row[0] % 2 == parity]
        )
        loaded_df = streams.stream_observation_load(spark, str(source), target)
    assert_matches_sql_definition(loaded_df, "stream_observation_load", awkward_dir)

    quarantined_df = ingest.quarantined_observations(
        open_target(spark, target, "readings")
    )
    faults = {fault.fault for row in quarantined_df.collect() for fault in row.faults}
    assert faults == {"missing", "unreadable", "too_long", "no_column"}
    source_records_sql = """
        SELECT delivery_id, line_no FROM export_lines
        WHERE file_name = 'observations.csv' AND line_no > 1 AND line_text != ''
    """
    key_columns = ["delivery_id", "line_no"]
    processed_keys_df = loaded_df.select(key_columns).union(
        quarantined_df.select(key_columns)
    )
    assert_same_rows(
        processed_keys_df, run_duckdb_query(awkward_dir, source_records_sql)[1]
    )


def test_late_row_lookup_avoids_full_history_scan(spark, tmp_path):
    target = open_target(spark, str(tmp_path), "history")
    history = HistoryTable(target, "fills", "patient_id string, day bigint", "day")
    fills_df = spark.range(0, 20_000, 1, 1).selectExpr("string(id) AS patient_id")
    for batch_id in range(18):
        with target.draft(batch_id + 1) as release:
            history.append(fills_df.selectExpr("*", f"{batch_id}L AS day"), release)

    def read_history(patient_filter: str, since: int):
        return history.near(
            fills_df.filter(patient_filter).selectExpr("*", f"{since} AS day"),
            since="day",
        )

    lookup_df = read_history("patient_id = 7", 0)
    assert len({path.rpartition("/")[0] for path in lookup_df.inputFiles()}) == 4
    assert (
        sum(
            count
            for count, _ in measure_rows_read_by_tasks(
                spark, lookup_df.collect, tmp_path
            )
        )
        < 360_000 / 40
    )
    assert lookup_df.filter("patient_id = 7").count() == 18
    assert (
        read_history("patient_id < 5000", 15).filter("patient_id < 5000").count()
        == 15_000
    )


def test_later_batches_avoid_full_static_table_scan(spark, tmp_path):
    fills_df = spark.range(200_000).selectExpr(
        "string(id % 20000) AS patient_id", "nullif(id div 20000, 0) AS stop"
    )
    table = StaticTable(Folder(spark, str(tmp_path)).write("fills", fills_df), "stop")
    batch_df = spark.sql("SELECT '7' AS patient_id, 8 AS start")
    for _ in range(3):
        with scratch_scope():
            lookup_df = table.near(batch_df, since="start")
        assert_same_rows(
            lookup_df.filter("patient_id = '7'"), [("7", None), ("7", 8), ("7", 9)]
        )
    assert (
        sum(
            count
            for count, _ in measure_rows_read_by_tasks(
                spark, lookup_df.collect, tmp_path
            )
        )
        <= 2000
    )
    assert table.near(batch_df.limit(0), since="start").isEmpty()


def test_history_compaction_preserves_results(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("dosewatch.streaming.history._SEGMENTS_PER_MERGE", 2)
    arrive_in_parts(spark, "stream_adherence", awkward, tmp_path)
