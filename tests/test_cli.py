"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from dosewatch import cli
from dosewatch.plans.catalog import discover_jobs
from dosewatch.session import tune_shuffle_partitions
from tests.support import configured, sample_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_a_documented_command():
    usage = cli.build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in discover_jobs().items())


def test_passes_options_to_job_and_does_not_overwrite_output(spark, tmp_path):
    output_dir = str(tmp_path / "gaps")
    command = [
        "largest_gaps",
        sample_dir("sf0.001"),
        "--k",
        "2",
        "--output",
        output_dir,
    ]
    cli.main([*command, "--format", "csv"])
    assert [
        row.position for row in spark.read.csv(output_dir, header=True).collect()
    ] == ["1", "2"]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_visit_classes_and_tiers_are_configurable(spark, awkward_dir, tmp_path):
    options = [
        "--visit-classes",
        "emergency",
        "--tiers",
        "1",
        "2",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["adverse_events", awkward_dir, *options])
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {row.encounterclass for row in rows} == {"emergency"}
    assert "low" not in {row.severity for row in rows}


@pytest.mark.parametrize(
    "name, lapses",
    [
        ("adherence_by_demographics", "nonadherent_pairs > 0"),
        ("patient_safety_profile", "nonadherent_pairs > 0"),
        ("stream_adherence", "adherence_status = 'non-adherent'"),
        ("adherence_incremental_refresh", "adherence_status = 'non-adherent'"),
    ],
)
def test_large_gap_threshold_reports_no_nonadherence(spark, name, lapses):
    result_df = discover_jobs()[name](spark, sample_dir("sf0.01"), gap_days=36_500)
    assert not result_df.isEmpty() and result_df.filter(lapses).isEmpty()


def test_missing_directory_error_includes_path(tmp_path):
    with pytest.raises(SystemExit, match="no folder .*typo"):
        cli.main(["readmissions", str(tmp_path / "typo")])


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with configured(spark, {conf_key: "5"}):
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(conf_key) == "5"
        spark.conf.unset(conf_key)
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(conf_key) == str(2**15)


def test_sql_command_resolves_tables_by_name(awkward_dir, capsys):
    cli.main(["sql", awkward_dir, "SELECT max(rule_id) * 111 FROM interaction_rules"])
    assert "777" in capsys.readouterr().out
