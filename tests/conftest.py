"""Shared fixtures: a local Spark session and the datasets used by multiple test modules."""

from __future__ import annotations

import pytest

from dosewatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Stored timestamps are timezone-naive, so daylight saving must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["plain", "sliced"])
def either_way(request, spark):
    """Run a test with the default config, then with the large-input config that splits large groups."""
    with configured(spark, LARGE_INPUT_CONF if request.param == "sliced" else {}):
        yield


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case tables as lists of rows, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
