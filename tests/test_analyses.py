"""Hand-computed boundary tests for the analyses, plus tests for those not expressible in SQL."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from dosewatch.analyses import adherence, cohorts, exposure, interactions
from dosewatch.analyses.adherence import AdherencePolicy
from dosewatch.plans import acute_care, drug_safety, patients, treatment
from dosewatch.plans.catalog import load_sql_definition
from tests.support import assert_same_rows, day, make_df, run_duckdb_query, write_tables

TABLET = "Plain Oral Tablet"
ONE_MICROSECOND = timedelta(microseconds=1)


def make_fills_df(spark, histories: dict[str, list[tuple]]):
    """Build fills from each patient's (description, start day, stop day). IDs follow input order."""
    rows = [
        dict(
            patient_id=patient_id,
            description=description,
            start=day(start),
            stop=stop and day(stop),
        )
        for patient_id, history in histories.items()
        for description, start, stop in history
    ]
    defaults = {"code": "c", "encounter_id": "elsewhere"}
    return make_df(
        spark,
        "medications",
        [{"id": n, **defaults, **row} for n, row in enumerate(rows)],
    )


def make_patients_df(spark, patient_ids):
    return make_df(
        spark,
        "patients",
        [{"id": patient_id, "gender": "F"} for patient_id in patient_ids],
    )


def make_monthly_fills(
    count: int, description: str = TABLET, first: int = 0
) -> list[tuple]:
    return [(description, 30 * n, 30 * n + 30) for n in range(first, first + count)]


def test_adherence_boundaries(spark):
    histories = {
        "gap of 30": [*make_monthly_fills(4), (TABLET, 150.99, 180)],
        "gap of 31": [
            *make_monthly_fills(3),
            (TABLET, 90, 120.99),
            (TABLET, 151.01, 180),
        ],
        "four fills": make_monthly_fills(4),
        "second open": [
            *make_monthly_fills(1),
            (TABLET, 30, None),
            *make_monthly_fills(3, first=2),
        ],
        "last open": [*make_monthly_fills(4), (TABLET, 120, None)],
        "relabelled": make_monthly_fills(5)
        + make_monthly_fills(4, TABLET.upper(), first=5),
        "early": [(TABLET, 20 * n, 20 * n + 30) for n in range(5)],
        "tied": [
            *make_monthly_fills(2),
            (TABLET, 60, 160),
            (TABLET, 60, 61),
            (TABLET, 100, 130),
        ],
        "injected": make_monthly_fills(9, "Plain Injection"),
    }
    medications_df = make_fills_df(
        spark, {**histories, "unregistered": make_monthly_fills(9)}
    )
    result_df = adherence.medication_adherence(
        medications_df, make_patients_df(spark, histories)
    )
    assert_same_rows(
        result_df.drop("gender", "medication"),
        [
            ("gap of 30", 5, 30, "adherent"),
            ("gap of 31", 5, 31, "non-adherent"),
            ("last open", 5, 0, "adherent"),
            ("relabelled", 5, 0, "adherent"),
            ("relabelled", 5, 0, "adherent"),
            ("early", 5, -10, "adherent"),
            ("tied", 5, 39, "non-adherent"),
        ],
    )
    policy = AdherencePolicy(form="INJECTION", gap_days=-1, min_fills=9)
    strict_df = adherence.medication_adherence(
        medications_df, make_patients_df(spark, histories), policy
    )
    assert strict_df.collect() == [
        ("injected", "F", "Plain Injection", 9, 0, "non-adherent")
    ]


def test_exposure_is_evaluated_at_encounter_start(spark):
    fills = {
        "starts then": (day(5), day(9), "elsewhere"),
        "stops then": (day(1), day(5), "elsewhere"),
        "starts during the stay": (day(5) + ONE_MICROSECOND, None, "elsewhere"),
        "just stopped": (day(1), day(5) - ONE_MICROSECOND, "elsewhere"),
        "prescribed there": (day(1), None, "visit"),
        "inverted": (day(6), day(4), "elsewhere"),
    }
    rows = [
        (n, "p", visit_id, name, name, *period)
        for n, (name, (*period, visit_id)) in enumerate(fills.items())
    ]
    visits_df = make_df(
        spark, "encounters", [("visit", "p", day(5), day(8), "inpatient")]
    )
    result_df = exposure.adverse_events(
        visits_df, make_df(spark, "medications", rows), make_patients_df(spark, "p")
    )
    actual_df = result_df.select("medication_code", exposure.MEDICATION_COUNT_COL)
    assert_same_rows(actual_df, [("starts then", 2), ("stops then", 2)])


def test_severity_tiers_count_fills_not_distinct_drugs(spark):
    fill_counts = {"four": 4, "five": 5, "nine": 9, "ten": 10, "none": 0}
    medications_df = make_fills_df(
        spark, {name: [(TABLET, 0, None)] * n for name, n in fill_counts.items()}
    )
    visits_df = make_df(
        spark,
        "encounters",
        [(name, name, day(1), None, "emergency") for name in fill_counts],
    )
    burden_df = exposure.compute_medication_burden(
        visits_df, medications_df, make_patients_df(spark, fill_counts)
    )
    assert dict(burden_df.select("patient_id", "severity").collect()) == {
        "four": "low",
        "five": "polypharmacy",
        "nine": "polypharmacy",
        "ten": "excessive polypharmacy",
    }


def test_interaction_boundaries(spark):
    combination_drug = "Oxycodone / Aspirin"
    histories = {
        "first class wins": [
            (combination_drug, 0, 9),
            ("diazepam", 0, 9),
            ("warfarin", 0, 9),
        ],
        "lower id is a": [("warfarin", 5, 9), ("ibuprofen", 0, 9)],
        "refills": [("warfarin", 0, None), *make_monthly_fills(3, "ibuprofen")],
        "touching": [("ibuprofen", 0, 5), ("warfarin", 5, 9)],
        "missing": [("ibuprofen", 0, 5), ("warfarin", 5.0001, 9)],
        "inverted inside": [("warfarin", 10, 5), ("ibuprofen", 1, 31)],
        "inverted astride": [("warfarin", 10, 5), ("ibuprofen", 6, 31)],
    }
    tables = make_fills_df(spark, histories), make_patients_df(spark, histories)
    expected = [("refills", "anticoagulant")] * 3 + [
        ("first class wins", "NSAID"),
        ("lower id is a", "anticoagulant"),
        ("touching", "NSAID"),
        ("inverted inside", "anticoagulant"),
    ]
    interactions_df = interactions.drug_interactions(*tables)
    assert_same_rows(interactions_df.select("patient_id", "drug_class_a"), expected)
    counts_df = interactions.count_standard_interactions(*tables).select(
        "patient_id", "pairs"
    )
    assert_same_rows(
        counts_df, Counter(patient_id for patient_id, _ in expected).items()
    )


@pytest.mark.parametrize(
    "job, key",
    [
        (treatment.medication_adherence, lambda row: -row.max_gap_days),
        (
            acute_care.adverse_events,
            lambda row: (-row[exposure.MEDICATION_COUNT_COL], row.encounter_start),
        ),
        (
            drug_safety.drug_interactions,
            lambda row: (row.interaction_risk, row.patient_id),
        ),
    ],
)
def test_findings_are_sorted(spark, awkward_dir, job, key):
    keys = [key(row) for row in job(spark, awkward_dir).collect()]
    assert keys == sorted(keys) and len(set(keys)) > 1


def test_findings_without_flagged_rows(spark, awkward, awkward_dir, tmp_path):
    flagged_keys = {
        row[1:3]
        for row in run_duckdb_query(awkward_dir, load_sql_definition("violations"))[1]
    }
    clean_tables = {
        name: [
            row for row in awkward[name] if (name, str(row["id"])) not in flagged_keys
        ]
        for name in ("patients", "encounters", "medications")
    }
    clean_dir = write_tables(tmp_path, clean_tables)
    expected = []
    for name in ("medication_adherence", "adverse_events", "drug_interactions"):
        query = f"SELECT count(*), count(DISTINCT patient_id) FROM ({load_sql_definition(name)})"
        expected.append(
            (
                name,
                *run_duckdb_query(awkward_dir, query)[1][0],
                *run_duckdb_query(clean_dir, query)[1][0],
            )
        )
    assert any(row[3] for row in expected)
    assert_same_rows(
        patients.findings_without_flagged_rows(spark, awkward_dir), expected
    )


def test_stratified_sample_has_exact_sizes_and_is_subset_of_source(spark, awkward_dir):
    visits = run_duckdb_query(
        awkward_dir, load_sql_definition("stream_adverse_events")
    )[1]
    tier_counts = Counter(visit[5] for visit in visits)
    sample = acute_care.review_sample(spark, awkward_dir, size=30).collect()
    assert Counter(row.severity for row in set(sample)) == {
        t: min(n, 30) for t, n in tier_counts.items()
    }
    assert set(sample) <= {
        (*visit[:2], visit[5], visit[4], tier_counts[visit[5]]) for visit in visits
    }


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    burden_df = spark.range(10_000).selectExpr(
        "string(id) encounter_id",
        "'p' patient_id",
        "'low' severity",
        f"id AS {exposure.MEDICATION_COUNT_COL}",
    )

    def draw_sample(df, seed: int) -> set[int]:
        sample_df = exposure.sample_per_tier(df, 1_000, seed)
        return {row[exposure.MEDICATION_COUNT_COL] for row in sample_df.collect()}

    sampled_ids = draw_sample(burden_df, seed=0)
    assert sampled_ids == draw_sample(burden_df.repartition(7), seed=0)
    assert len(sampled_ids & draw_sample(burden_df, seed=1)) < 150
    assert all(
        60 < count < 140 for count in Counter(n // 1_000 for n in sampled_ids).values()
    )


def test_control_matching_is_stratified_unique_and_maximal(
    spark, either_way, awkward, awkward_dir
):
    cases = {
        row[0]
        for row in run_duckdb_query(
            awkward_dir, load_sql_definition("drug_interactions")
        )[1]
    }
    strata = {p["id"]: (p["gender"], p["birthdate"].year) for p in awkward["patients"]}
    matches = patients.matched_controls(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:3] for row in matches], [(case, *strata[case]) for case in cases]
    )

    case_by_control = {row.control_id: row.case_id for row in matches if row.control_id}
    assert all(
        c not in cases and strata[c] == strata[case]
        for c, case in case_by_control.items()
    )
    candidate_counts = Counter(
        strata[patient_id] for patient_id in strata.keys() - cases
    )
    max_match_counts = Counter(strata[case] for case in cases) & candidate_counts
    assert Counter(map(strata.get, case_by_control)) == max_match_counts
    assert (
        sum(row.control_id is not None for row in matches) == len(case_by_control) > 0
    )

    shuffled_df = make_df(spark, "patients", awkward["patients"][::-1]).repartition(3)
    rematched_df = cohorts.match_controls(
        make_df(spark, "patient_id string", zip(cases)), shuffled_df
    )
    assert_same_rows(rematched_df, matches)
