"""Tests for CSV ingestion, rejection of invalid input, and reruns.

All files are synthetic test data, including their names, identity numbers and errors.
"""

from __future__ import annotations

import logging
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from dosewatch.plans import end_to_end
from dosewatch.plans.catalog import load_sql_definition
from dosewatch.plans.locations import open_tables, open_target
from dosewatch.schema import TABLES
from dosewatch.sources.export import MAX_RECORD_LINES, read_export
from dosewatch.sources.folder import Folder
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    configured,
    run_duckdb_query,
    sample_dir,
    write_file,
)

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "4096"}
CONDITIONS_HEADER = "SSN,CODE,PATIENT,ENCOUNTER,DESCRIPTION,START,STOP"
FINDINGS = ("medication_adherence", "adverse_events", "drug_interactions")


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines = [
        f"{line_no},{'x' * (line_no % 50)}" * (line_no % 9 != 0)
        for line_no in range(1, 2_000)
    ]
    write_file(tmp_path / "a.csv", *lines, ending="\r\n", encoding="utf-8-sig")
    write_file(tmp_path / "b.csv", *lines[:3])
    expected = [
        (1, "a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    with configured(spark, SMALL_PARTITIONS_CONF):
        lines_df = read_export(Folder(spark, str(tmp_path))).lines
        assert_same_rows(
            lines_df, expected + [(1, "b.csv", *line[2:]) for line in expected[:3]]
        )
    assert_same_rows(
        read_export(Folder(spark, str(tmp_path / "a.csv"))).lines, expected
    )
    with pytest.raises(PySparkException, match="changed while"):
        lines_df.select("line_no").collect()


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "shuffled"]
)
def test_multiline_records_are_reassembled_across_splits_and_batches(
    spark, tmp_path, settings
):
    rng, expected = random.Random(0), []
    for delivery in (1, 2, 3):
        lines = rng.choices(
            ["a", "", '"', 'b,"é', '""', '"c","'], [9, 2, 1, 1, 2, 1], k=3_000
        )
        lines[1_000:1_000] = ["no quote in a whole block"] * 400 + ["x" * 10_000]
        if "".join(lines).count('"') % 2 != delivery % 2:
            lines.append('"')
        write_file(tmp_path / str(delivery) / "a.csv", *lines, "end")
        quote_count = 0
        for line_no, line in enumerate([*lines, "end"], start=1):
            if quote_count % 2:
                expected[-1][-1] += f"\n{line}"
            else:
                expected.append([delivery, "a.csv", line_no, line])
            quote_count += line.count('"')
    batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionNum": "20",
    }
    with configured(spark, SMALL_PARTITIONS_CONF | batch_conf | settings):
        records_df = read_export(Folder(spark, str(tmp_path)), multiline=True).lines
        assert_same_rows(records_df, expected)
    with pytest.raises(PySparkException, match="changed while"):
        records_df.select("line_text").collect()


@pytest.mark.parametrize("last_line", ["end", 'another stray"'])
def test_unclosed_quote_error_includes_line_number(spark, tmp_path, last_line):
    write_file(
        tmp_path / "a.csv", "A", "sound", 'stray"', *["x"] * MAX_RECORD_LINES, last_line
    )
    with pytest.raises(
        PySparkException, match="never closed in delivery 1, a.csv, line 3"
    ):
        read_export(Folder(spark, str(tmp_path)), multiline=True).lines.collect()


@pytest.mark.parametrize("folders", [["north"], ["north_1", "south_1"]])
def test_rejects_missing_or_duplicate_delivery_numbers(spark, tmp_path, folders):
    for name in folders:
        write_file(tmp_path / name / "conditions.csv", CONDITIONS_HEADER)
    with pytest.raises(ValueError, match="delivery number"):
        read_export(Folder(spark, str(tmp_path)))


def test_pipeline_output_is_consistent_and_unchanged_by_failed_rerun(
    spark, tmp_path, monkeypatch
):
    source = sample_dir("sf0.01")
    target = str(tmp_path)
    counts = end_to_end.export_to_findings(spark, source, target).collect()
    published = open_tables(spark, target)

    expected = []
    for name in (*TABLES, *FINDINGS, "validation_log", "validation_report"):
        sql = f"SELECT * FROM {name}" if name in TABLES else load_sql_definition(name)
        columns, rows = run_duckdb_query(
            open_target(spark, target, "findings").latest().path, sql
        )
        assert_same_rows(spark.table(name).drop("detected_at"), rows)
        key = "id" if name == "patients" else "patient_id"
        patient_count = (
            len({row[columns.index(key)] for row in rows}) if key in columns else None
        )
        expected.append((name, len(rows), patient_count))
    assert_same_rows(counts, expected)

    monkeypatch.setattr(end_to_end, "adverse_events", lambda *tables: 1 / 0)
    with pytest.raises(RuntimeError, match="'exposure' failed"):
        end_to_end.export_to_findings(spark, source, target)
    assert open_tables(spark, target) == published


def test_registered_views_persist_across_sessions(spark, awkward_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS records")
    Folder(spark, awkward_dir).register_views("records")
    assert spark.newSession().table("records.drug_classes").count() == 9
