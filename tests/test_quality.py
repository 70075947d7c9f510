"""Boundary tests for the data quality rules, using hand-calculated expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from dosewatch.plans import validation
from dosewatch.plans.locations import open_tables
from dosewatch.quality import profile, scorecard
from dosewatch.quality.log import validation_log
from dosewatch.quality.rules import (
    RULES,
    select_rules,
    stop_before_start,
    find_violations,
)
from dosewatch.schema import TABLES
from tests.support import assert_same_rows, day, make_df, write_tables

BIRTHDATE = date(1880, 1, 1)


def make_input_tables(spark, **rows_by_table) -> dict:
    return {name: make_df(spark, name, rows_by_table.get(name, [])) for name in TABLES}


def reading(observation_id: int, code: str, value: float | None, **overrides) -> dict:
    return {
        "id": observation_id,
        "code": code,
        "description": "Test",
        "value_numeric": value,
        **overrides,
    }


def test_rules_flag_only_values_outside_their_limits(spark):
    tables = make_input_tables(
        spark,
        patients=[
            {
                "id": "old",
                "birthdate": BIRTHDATE,
                "deathdate": BIRTHDATE + timedelta(43_830),
            },
            {
                "id": "older",
                "birthdate": BIRTHDATE,
                "deathdate": BIRTHDATE + timedelta(43_831),
            },
            {
                "id": "newborn",
                "birthdate": date(2020, 1, 1),
                "deathdate": date(2020, 1, 1),
            },
            {
                "id": "unborn",
                "birthdate": BIRTHDATE,
                "deathdate": BIRTHDATE - timedelta(1),
            },
            {"id": "poor", "income": Decimal(-5), "healthcare_expenses": Decimal(-7)},
        ],
        encounters=[
            {
                "id": "that day",
                "patient_id": "newborn",
                "start": day(0.99),
                "stop": day(0.99),
            },
            ("next day", "newborn", day(1), day(1) - timedelta(seconds=0.5)),
        ],
        observations=[
            reading(1, "8302-2", 300.0, category="vital-signs", units=""),
            reading(2, "8302-2", 301.5, category="laboratory"),
            reading(3, "8302-2", None, category="exam"),
            reading(4, "72514-3", 0.0),
            reading(5, "72514-3", -0.0004),
        ],
        allergies=[{"id": 1, "start": BIRTHDATE, "stop": BIRTHDATE - timedelta(1)}],
    )
    log = (
        validation_log(tables, detected_at=datetime(2025, 1, 1)).orderBy("id").collect()
    )
    assert [(row.id, row.record_id, row.issue_description) for row in log] == [
        (1, "2", "Lab/vital-sign observation (8302-2 - Test) has no units recorded"),
        (2, "unborn", "Deathdate (1879-12-31) is before birthdate (1880-01-01)"),
        (
            3,
            "next day",
            "Stop (2020-01-01 23:59:59.5) is before start (2020-01-02 00:00:00)",
        ),
        (
            4,
            "next day",
            "Encounter start (2020-01-02) is after patient deathdate (2020-01-01)",
        ),
        (5, "poor", "income is negative (-5.00)"),
        (6, "older", "Age at death is 120.0 years"),
        (7, "2", "Body Height value 301.5  is outside 0-300cm"),
        (8, "5", "Pain severity value -0.0004 is outside the 0-10 scale"),
    ]
    assert {row.detected_at for row in log} == {datetime(2025, 1, 1)}


def test_quality_score_counts_each_violation_on_the_same_record(spark):
    valid_rows = [reading(observation_id, "other", 1.0) for observation_id in range(9)]
    row_with_two_violations = reading(9, "8302-2", -1.0, category="laboratory")
    tables = make_input_tables(
        spark, observations=[*valid_rows, row_with_two_violations]
    )
    assert scorecard.compute_quality_score(tables).first() == (10, 2, 80.0)


def test_custom_rule_is_included_in_violations_and_rule_summary(spark):
    periods = [
        {"id": 1, "start": BIRTHDATE, "stop": BIRTHDATE - timedelta(1)},
        {"id": 2, "start": BIRTHDATE},
    ]
    tables = make_input_tables(spark, allergies=periods)
    rules = [stop_before_start("allergies")]
    assert_same_rows(
        find_violations(tables, [*RULES, *rules]).select("record_id"), [("1",)]
    )
    assert scorecard.summarise_rule_results(tables, rules).first()[3:] == (1, 1, 100.0)


def test_select_rules_rejects_unknown_rule():
    with pytest.raises(ValueError):
        select_rules(name="stop_before_start", table="allergies")


def test_constraint_audit_counts_violations_per_constraint(spark, awkward, tmp_path):
    extra_patients = [
        {"id": "p1", "gender": "FM"},
        {"id": "p1", "gender": "F  "},
        {},
        {},
    ]
    tables, expected = awkward | {"patients": awkward["patients"] + extra_patients}, []
    id_counts = {
        name: Counter(row.get("id") for row in tables[name]) for name in TABLES
    }
    for name, table in TABLES.items():
        for field in table.fields:
            values = [row.get(field.name) for row in tables[name]]
            non_null = [value for value in values if value is not None]
            counts = {}
            if field.required:
                counts["required"] = values.count(None)
            if field.limit:
                counts["max_length"] = sum(
                    len(text.rstrip(" ")) > field.limit for text in non_null
                )
            if field.parent:
                counts["foreign_key"] = sum(
                    value not in id_counts[field.parent] for value in non_null
                )
            if field.name == "id":
                counts["primary_key"] = sum(
                    id_counts[name][value] > 1 for value in non_null
                )
            expected += [(name, field.name, *count) for count in counts.items()]
    assert len({constraint for _, _, constraint, count in expected if count}) == 4
    assert_same_rows(
        validation.constraint_audit(spark, write_tables(tmp_path, tables)), expected
    )


def test_rerun_overwrites_validation_log(spark, awkward_dir, empty_dir, tmp_path):
    validation.validation_log(spark, awkward_dir, str(tmp_path))
    log_df = open_tables(spark, str(tmp_path))["validation_log"]
    assert log_df.select("detected_at").dropna().distinct().count() == 1
    validation.validation_log(spark, empty_dir, str(tmp_path))
    assert open_tables(spark, str(tmp_path))["validation_log"].isEmpty()


def test_cardinality_includes_empty_tables_and_treats_columns_with_nulls_as_non_constant(
    spark,
):
    rows = [("x", "x", "x"), ("x", None, "X")]
    df = make_df(spark, "same string, gappy string, cased string", rows)
    tables = {"full": df, "empty": df.limit(0)}
    result_df = profile.cardinality(tables, {"full": df.columns, "empty": ["same"]})
    expected = [
        ("full", "same", 1, True),
        ("full", "gappy", 1, False),
        ("full", "cased", 2, False),
    ]
    assert_same_rows(result_df, [*expected, ("empty", "same", 0, False)])
