"""Physical plan tests that catch regressions which would only show up at scale."""

from __future__ import annotations

import re

import pytest

from dosewatch.analyses import coverage
from dosewatch.plans import (
    acute_care,
    drug_safety,
    profiling,
    treatment,
    updates,
    validation,
)
from dosewatch.sources.scratch import BROADCAST_BYTES_SETTING
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    make_df,
    physical_plan,
    measure_rows_read_by_tasks,
    sample_dir,
    written_plans,
)

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark):
    def explain(job, conf=NO_BROADCAST_CONF) -> str:
        with configured(spark, conf):
            return physical_plan(job(spark, sample_dir("sf0.001")))

    return explain


@pytest.fixture
def all_plans_of(spark):
    def explain(job, conf=NO_BROADCAST_CONF) -> list[str]:
        with configured(spark, conf), written_plans() as plans:
            result_df = job(spark, sample_dir("sf0.001"))
            return [*plans, physical_plan(result_df)]

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


def test_rule_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(validation.missing_units_on_measurement)
    assert "IsNull(units)" in plan and "In(category" in plan
    assert "value_text" not in plan and "Exchange" not in plan


def test_rules_on_same_table_share_one_scan(plan_of):
    assert plan_of(validation.check_results).count("observations.parquet") == 1


def test_adherence_aggregates_gaps_without_extra_shuffle(plan_of):
    keys = extract_shuffle_keys(plan_of(treatment.medication_adherence))
    assert sorted(keys) == ["patient_id", "patient_id", "patient_id, code"]


def test_exposure_counts_reuse_join_partitioning(all_plans_of):
    (plan,) = (
        plan for plan in all_plans_of(acute_care.adverse_events) if "Window" in plan
    )
    assert extract_shuffle_keys(plan) == ["patient_id", "patient_id"]


@pytest.mark.parametrize(
    "job", [acute_care.adverse_events, drug_safety.drug_interactions]
)
def test_pair_join_samples_each_side_once_and_is_not_recomputed_by_sort(
    all_plans_of, job
):
    plans = all_plans_of(job, {**LARGE_INPUT_CONF, BROADCAST_BYTES_SETTING: "1000000"})
    assert sum(") Sample" in plan for plan in plans) == 2
    assert sum("_salt" in plan and "_cuts" in plan for plan in plans) == 1
    assert "_cuts" not in plans[-1] and len(plans) <= 9


def test_salted_join_prunes_unused_columns(plan_of):
    plan = plan_of(validation.check_results, LARGE_INPUT_CONF)
    (read_schema,) = re.findall(
        r"encounters.parquet\].*?ReadSchema: (.*?)\n", plan, re.DOTALL
    )
    assert "_salt" in plan and "description" not in read_schema


def test_joins_on_unique_ids_skip_skew_detection(spark, plan_of, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "sample", lambda *_, **__: pytest.fail("Sampled.")
    )
    plan_of(updates.medication_upsert, LARGE_INPUT_CONF)


@pytest.mark.parametrize("analysis", ["polypharmacy", "duplication", "interactions"])
def test_skewed_patient_spans_are_distributed_across_tasks(spark, tmp_path, analysis):
    fills_df = spark.range(40_000).selectExpr(
        "'shared' AS patient_id",
        "string(id div 10) AS code",
        "IF(id < 20000, 'a', 'b') AS drug_class",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(id % 10 * 40) AS start",
        "start + INTERVAL 20 DAYS AS stop",
    )
    rules_df = make_df(spark, "interaction_rules", [(1, "a", "b", "risk")])
    run_analysis = {
        "polypharmacy": coverage.polypharmacy_periods,
        "duplication": coverage.therapeutic_duplication,
        "interactions": lambda df: coverage.interaction_exposure_days(df, rules_df),
    }[analysis]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        task_metrics = measure_rows_read_by_tasks(
            spark, lambda: run_analysis(fills_df).collect(), tmp_path
        )
    assert 0 < max(shuffle_rows for _, shuffle_rows in task_metrics) < 40_000 / 3


def test_window_is_partitioned_by_slice_for_skewed_patient(plan_of):
    keys = extract_shuffle_keys(plan_of(profiling.reading_jumps, LARGE_INPUT_CONF))
    assert keys[0] == "patient_id, code, units, _slice"


def test_review_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 25, Partial", plan_of(acute_care.review_sample))
