"""Tests that every exact job matches its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dosewatch.plans.catalog import list_sql_jobs, discover_jobs
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql_definition,
    configured,
    physical_plan,
    sample_dir,
)

# Physical plan operators that indicate an all-pairs join or rows being serialized to Python workers.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def check_job(spark, name: str, data_dir: str) -> None:
    result_df = discover_jobs()[name](spark, data_dir)
    if name in list_sql_jobs():
        assert_matches_sql_definition(result_df, name, data_dir)
    else:
        result_df.collect()
    plan = physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["sample", "awkward", "awkward_sliced", "empty"])
def outcomes(request, spark, awkward_dir, empty_dir):
    """Return a completed future per selected job on one dataset. Checks are small, so run concurrently."""
    data_dir = {"sample": sample_dir("sf0.01"), "empty": empty_dir}.get(
        request.param, awkward_dir
    )
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]
    settings = LARGE_INPUT_CONF if request.param == "awkward_sliced" else {}
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_job, spark, name, data_dir)
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_and_matches_its_definition(outcomes, name):
    outcomes[name].result()
