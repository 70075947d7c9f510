"""Tests for releases, patched tables, scratch storage and concurrent execution."""

from __future__ import annotations

from datetime import date

import pytest

from dosewatch import schema
from dosewatch.parallel import run_concurrently
from dosewatch.sources.folder import Folder
from dosewatch.sources.patched import PatchedTable
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize, scratch_scope
from tests.support import assert_same_rows, make_df

PATIENT_DEFAULTS = {
    "birthdate": date(1871, 11, 11),
    "race": "other",
    "ethnicity": "none",
    "gender": "F",
}


@pytest.fixture
def releases(spark, tmp_path):
    return Releases(Folder(spark, str(tmp_path)))


def test_failed_run_keeps_previous_release_current(spark, releases):
    with pytest.raises(FileNotFoundError):
        releases.latest()
    with releases.draft() as release:
        release.write("numbers", spark.range(3))
    with pytest.raises(InterruptedError), releases.draft() as release:
        release.write("numbers", spark.range(100))
        raise InterruptedError
    assert releases.latest()["numbers"].count() == 3

    with releases.draft() as release:
        release.write("numbers", spark.range(5))
    assert releases.latest()["numbers"].count() == 5
    assert releases.union("numbers", "id bigint").count() == 8


def test_current_returns_latest_version_of_each_table_and_excludes_stale_logs(
    spark, releases
):
    def publish(row_count: int, *table_names: str) -> dict[str, int]:
        with releases.draft() as release:
            for name in table_names:
                release.write(name, spark.range(row_count).toDF("other"))
        current = releases.current()
        return {name: current[name].count() for name in current.table_names()}

    publish(1, "medications", "applied_changes", "validation_log")
    unchanged_counts = {"medications": 1, "applied_changes": 1}
    assert publish(4, "adverse_events") == unchanged_counts | {
        "validation_log": 1,
        "adverse_events": 4,
    }
    assert publish(2, "patients") == unchanged_counts | {"patients": 2}
    assert publish(3, *schema.TABLES) == dict.fromkeys(schema.TABLES, 3)
    assert "validation_log" not in releases.current()


@pytest.mark.parametrize("share", [99, 0], ids=["small patches", "large patches"])
def test_patches_replace_rows_by_key_and_only_large_patches_trigger_compaction(
    spark, releases, share
):
    table = PatchedTable(
        releases, "key int, value int", ["key"], 2, max_patch_share=share
    )
    assert table.read().isEmpty()
    expected: dict[int, list[int]] = {}
    changes = [
        {1: [10, 11], 2: [20], 3: [30]},
        {1: [12], 2: []},
        {1: [], 4: [40]},
        {2: [21]},
    ]
    for change in [*changes, {4: [41]}, {3: []}]:
        patch_df = make_df(
            spark,
            table.schema,
            [(k, v) for k, values in change.items() for v in values],
        )
        with releases.draft() as release:
            table.update(make_df(spark, "key int", zip(change)), patch_df, release)
        expected |= change
        assert_same_rows(
            table.read(), [(k, v) for k, values in expected.items() for v in values]
        )
    has_snapshot = ["snapshot" in release for release in releases.published().values()]
    assert has_snapshot == [True] + [share == 0] * 5
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 4


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        results = run_concurrently(spark, {"copy": lambda: materialize(spark.range(3))})
        files = [Folder(spark, path) for path in results["copy"].inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 2


def test_run_concurrently_reports_name_of_failed_step(spark):
    with pytest.raises(RuntimeError, match="'broken' failed"):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
