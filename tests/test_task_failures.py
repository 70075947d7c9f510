"""Tests that results remain correct when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from dosewatch import schema
from dosewatch.analyses import adherence, exposure
from dosewatch.sources.folder import Folder
from tests.support import LARGE_INPUT_CONF, assert_matches_sql_definition, configured


@pytest.fixture
def unreliable(spark, awkward_dir):
    """Yield a table reader whose scan tasks fail on their first attempt after emitting some rows."""
    retries = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test.")
        retries.add(TaskContext.get().attemptNumber())

    def open_table(name: str):
        df = Folder(spark, awkward_dir)[name]
        return df.mapInArrow(fail_once, df.schema)

    with configured(
        spark, LARGE_INPUT_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield open_table
    assert retries.value > 0


def test_sliced_windows_are_correct_after_task_retries(unreliable, awkward_dir):
    history_df = adherence.fill_history(unreliable("medications"))
    assert_matches_sql_definition(history_df, "fill_history", awkward_dir)


def test_salted_and_sliced_joins_are_correct_after_task_retries(
    unreliable, awkward_dir
):
    tables = map(unreliable, ("encounters", "medications", "patients"))
    assert_matches_sql_definition(
        exposure.adverse_events(*tables), "adverse_events", awkward_dir
    )
