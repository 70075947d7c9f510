"""Tests for model accuracy on held-out data, data leakage, and model persistence."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from dosewatch.models import segments
from dosewatch.plans import modelling
from dosewatch.plans.catalog import load_sql_definition
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    run_duckdb_query,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.1")


def compute_roc_auc(rows) -> float:
    """Return the ROC AUC for rows whose last two fields are (label, risk)."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(rows) - n_pos)
    )


def test_lapse_risk_meets_auc_threshold_and_can_be_reloaded(spark, sample, tmp_path):
    scored = modelling.lapse_risk_model(spark, sample, str(tmp_path)).collect()
    labels_sql = """
        SELECT id, patient_id, lead(start::DATE) OVER series - stop::DATE > 30 AS lapsed
        FROM medications WHERE description ILIKE '%oral tablet%'
        WINDOW series AS (PARTITION BY patient_id, code ORDER BY start, id)
        QUALIFY lapsed IS NOT NULL AND start >= '2022-01-01'
    """
    assert_same_rows(
        [row[:3] for row in scored], run_duckdb_query(sample, labels_sql)[1]
    )
    assert all(0 < row.risk < 1 for row in scored) and compute_roc_auc(scored) > 0.78
    assert_same_rows(
        modelling.lapse_risk_model(spark, sample, str(tmp_path), train=False), scored
    )
    pending_df = modelling.lapse_risk_model(
        spark, sample, str(tmp_path), train=False, pending=True
    )
    assert pending_df.selectExpr("count(lapsed) = 0 AND min(risk) > 0").first() == (
        True,
    )


def test_lapse_risk_has_no_temporal_leakage(spark, awkward, awkward_dir, tmp_path):
    past_fills = [
        fill for fill in awkward["medications"] if fill["start"] < datetime(2024, 11, 1)
    ]
    truncated_dir = write_tables(tmp_path, {**awkward, "medications": past_fills})
    full_risks, truncated_risks = (
        {
            row.medication_id: row.risk
            for row in modelling.lapse_risk_model(spark, folder).collect()
        }
        for folder in (awkward_dir, truncated_dir)
    )
    assert truncated_risks and truncated_risks == pytest.approx(
        {fill_id: full_risks[fill_id] for fill_id in truncated_risks}, abs=1e-9
    )


def test_acute_visit_risk_meets_auc_threshold_and_can_be_reloaded(
    spark, sample, tmp_path
):
    scored = modelling.acute_visit_risk_model(spark, sample, str(tmp_path)).collect()
    cohort_sql = f"""
        SELECT id, id IN (
            SELECT patient_id FROM ({load_sql_definition("acute_visits")}) WHERE year(start) = 2024
        )
        FROM patients
        WHERE birthdate < '2024-01-01' AND coalesce(deathdate >= '2024-01-01', true)
    """
    assert_same_rows(
        [row[:2] for row in scored], run_duckdb_query(sample, cohort_sql)[1]
    )
    assert all(0 <= row.risk <= 1 for row in scored) and compute_roc_auc(scored) > 0.8
    rescored_df = modelling.acute_visit_risk_model(
        spark, sample, str(tmp_path), training_years=0
    )
    assert_same_rows(rescored_df, scored)


def test_acute_visit_risk_has_no_temporal_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    def censor_at_cutoff(rows: list[dict]) -> list[dict]:
        started = [row for row in rows if row["start"].year < 2024]
        return [
            r if r["stop"] and r["stop"].year < 2024 else r | {"stop": None}
            for r in started
        ]

    history = {
        t: censor_at_cutoff(awkward[t])
        for t in ("encounters", "medications", "conditions")
    }
    full_risks, truncated_risks = (
        modelling.acute_visit_risk_model(spark, folder)
        .select("patient_id", "risk")
        .collect()
        for folder in (awkward_dir, write_tables(tmp_path, awkward | history))
    )
    assert_same_rows(truncated_risks, full_risks)


def test_imputation_beats_most_frequent_reason_baseline(spark, sample):
    fills = run_duckdb_query(
        sample, "SELECT id, code, reasoncode, start < '2023-01-01' FROM medications"
    )[1]
    reason_counts, held_out = defaultdict(Counter), {}
    for fill_id, code, reason, is_before_cutoff in fills:
        if reason and is_before_cutoff:
            reason_counts[code][reason] += 1
        else:
            held_out[fill_id] = code, reason
    predicted = modelling.reasoncode_imputation(spark, sample).collect()
    assert_same_rows(
        [row[:2] for row in predicted], [(n, v[1]) for n, v in held_out.items()]
    )
    assert {row[2] for row in predicted} <= {
        reason for counts in reason_counts.values() for reason in counts
    }
    mode_by_code = {
        code: counts.most_common(1)[0][0] for code, counts in reason_counts.items()
    }
    baseline = np.mean(
        [
            mode_by_code.get(code) == reason
            for code, reason in held_out.values()
            if reason
        ]
    )
    assert np.mean([row[1] == row[2] for row in predicted if row[1]]) > baseline + 0.2


def test_imputation_has_no_label_leakage(spark, awkward, awkward_dir, tmp_path):
    null_reason = {"reasoncode": None, "reasondescription": None}
    masked_fills = [
        f | null_reason if f["start"].year >= 2023 else f
        for f in awkward["medications"]
    ]
    with_reasons, without_reasons = (
        modelling.reasoncode_imputation(spark, folder).drop("reasoncode").collect()
        for folder in (
            awkward_dir,
            write_tables(tmp_path, awkward | {"medications": masked_fills}),
        )
    )
    assert_same_rows(without_reasons, with_reasons)


def compute_segment_distances(
    spark, data_dir: str
) -> tuple[np.ndarray, np.ndarray, float]:
    """Recompute centroid distances and assert that the reported distances match.

    Return each patient's squared distances to the assigned and nearest centroids, and the
    total sum of squares around the global mean.
    """
    diagnoses = pd.DataFrame(
        run_duckdb_query(data_dir, "SELECT DISTINCT patient_id, code FROM conditions")[
            1
        ]
    )
    indicators = pd.crosstab(diagnoses[0], diagnoses[1])
    vectors = indicators.to_numpy() / np.sqrt(
        indicators.to_numpy().sum(axis=1, keepdims=True)
    )
    assignments = sorted(modelling.patient_segments(spark, data_dir).collect())
    assert [row.patient_id for row in assignments] == list(indicators.index)

    labels = np.array([row.segment for row in assignments])
    centroids = np.array(
        [vectors[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    return (
        assigned_distances,
        distances.min(axis=1),
        ((vectors - vectors.mean(axis=0)) ** 2).sum(),
    )


@pytest.mark.parametrize("name", ["awkward", "sf0.1"])
def test_segments_are_compact_and_distances_are_correct(spark, awkward_dir, name):
    data_dir = awkward_dir if name == "awkward" else sample_dir(name)
    assigned_distances, nearest_distances, total_sum_of_squares = (
        compute_segment_distances(spark, data_dir)
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) > 0.97
    assert assigned_distances.sum() < 0.9 * total_sum_of_squares


@pytest.mark.parametrize("codes", ["aa", "aabc"])
def test_one_segment_per_diagnosis_set_when_fewer_sets_than_segments(spark, codes):
    rows = [{"patient_id": str(i), "code": code} for i, code in enumerate(codes)]
    assignments = sorted(
        segments.segment_patients(make_df(spark, "conditions", rows)).collect()
    )
    assert len({row.segment for row in assignments}) == len(set(codes))
    assert assignments[0].segment == assignments[1].segment and {
        row.distance for row in assignments
    } == {0}


def test_empty_segments_are_filled_from_segments_with_multiple_diagnosis_sets(spark):
    assignments = [("a", 9, 0), ("b", 1, 0), ("c", 2, 0), ("d", 1, 2)]
    assignments_df = make_df(
        spark, "mix string, patients int, segment int", assignments
    )
    reassigned = segments.fill_empty_segments(assignments_df, 4).collect()
    assert sorted(row.segment for row in reassigned) == [0, 1, 2, 3]


@pytest.mark.parametrize("name", ["awkward", "sf0.001", "sf0.1"])
def test_propensity_scores_match_newtons_method(spark, awkward_dir, name):
    data_dir = awkward_dir if name == "awkward" else sample_dir(name)
    sql = f"""
        SELECT id, id IN (
                SELECT patient_id FROM ({load_sql_definition("classified_fills")})
                WHERE drug_class = 'NSAID' AND start >= '2020-01-01'
            ),
            1, (DATE '2020-01-01' - birthdate) / 3652.5, gender = 'F',
            (
                SELECT ln(1 + count(*)) FROM encounters
                WHERE patient_id = p.id AND year(start) < 2020
            ),
            (
                SELECT ln(1 + count(DISTINCT code)) FROM conditions
                WHERE patient_id = p.id AND year(start) < 2020
            )
        FROM patients p
        WHERE birthdate < '2020-01-01' AND coalesce(deathdate >= '2020-01-01', true)
    """
    rows = run_duckdb_query(data_dir, sql)[1]
    treated = np.array([row[1] for row in rows])
    features = np.array([row[2:] for row in rows], float)
    penalty = np.diag([0.0, 1, 1, 1, 1])
    coefficients = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (p - treated) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (p * (1 - p)) @ features + penalty, gradient
        )
    weights = 1 / np.where(treated, p, 1 - p)
    expected = [
        (*row[:2], *values) for row, *values in zip(rows, p.tolist(), weights.tolist())
    ]
    assert_same_rows(modelling.propensity_weights(spark, data_dir), expected)


@pytest.mark.parametrize("shared_visits", [0, 3_000])
def test_discovery_recovers_simulated_interactions_and_ignores_single_drug_effects(
    spark, tmp_path, shared_visits
):
    rng, tables = random.Random(0), defaultdict(list)
    classes = ["alpha", "beta", "gamma", "delta", "risky"]
    rate_ratios = {("alpha", "beta"): 5, ("alpha", "gamma"): 2, ("delta", "gamma"): 5}
    for i in range(3_000):
        patient = f"p{i}"
        prescribed = set(rng.sample(classes, rng.randint(1, 2)))
        tables["patients"].append((patient, date(1950 + i % 40, 1, 1), day(730).date()))
        tables["encounters"].append((patient, patient, day(0), None, "wellness"))
        for name in sorted(prescribed):
            fill = (len(tables["medications"]), patient, patient, name, name, day(365))
            tables["medications"].append(fill)
        rate = (4 if "risky" in prescribed else 1) * rate_ratios.get(
            tuple(sorted(prescribed)), 1
        )
        frailty = rng.uniform(0.5, 1.5) * len(prescribed)
        for offset in range(730):
            if rng.random() < frailty * (rate if offset > 365 else 1) / 400:
                visit = (f"{patient}/{offset}", patient, day(offset), None, "emergency")
                tables["encounters"].append(visit)
    tables["patients"].append(("shared", date(1950, 1, 1), day(730).date()))
    for i, name in enumerate(classes, start=1):
        tables["medications"].append((-i, "shared", "shared", name, name, day(100 * i)))
    for i in range(shared_visits):
        visit = (i, "shared", day(rng.randrange(730)), None, "Emergency ")
        tables["outside_encounters"].append(visit)
    tables["drug_keywords"] = [(i, name, name) for i, name in enumerate(classes)]
    tables["interaction_rules"] = [(1, "gamma", "delta", "known")]
    pairs = modelling.interaction_discovery(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert len(pairs) == 9
    proposed = {pair[:2]: pair.rate_ratio for pair in pairs if pair.proposed}
    assert proposed == pytest.approx({pairs[0][:2]: 5, pairs[1][:2]: 2}, rel=0.2)
    assert list(proposed) == [("alpha", "beta"), ("alpha", "gamma")]


def test_suggestions_prefer_stems_over_indications(spark, tmp_path):
    # The brand and ingredient names are synthetic test data.
    products = {
        "Brandone lisinopril 10 MG Oral Tablet": "pressure",
        "Brandtwo ibuprofen 200 MG Oral Capsule": "pain",
        "Extraordinary ZOFENOPRIL 7.5 MG Oral Tablet": "pain",
        "Pack {week 1: 7 x (balujexol 1 MG Oral Tablet)}": None,
        "Brandthree fendaljexol 2 MG Oral Capsule": None,
        "Brandfour mystex 5 MG Oral Tablet": "pain",
        "Oral Tablet": None,
    }
    tables = {
        "medications": [
            {"id": i, "description": description, "reasoncode": reason}
            for i, (description, reason) in enumerate(products.items())
        ],
        "drug_keywords": [
            (1, "Lisinopril", "ACE_inhibitor"),
            (2, "ibuprofen", "NSAID"),
        ],
        "drug_classes": [("ACE_inhibitor", "heart"), ("NSAID", None)],
    }
    suggestions_df = modelling.drug_class_suggestions(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(
        suggestions_df.select(
            "suggested_keyword", "suggested_class", "is_new_class", "basis"
        ),
        [
            ("zofenopril", "ACE_inhibitor", False, "known_stem"),
            ("balujexol", "jexol_group", True, "new_stem"),
            ("fendaljexol", "jexol_group", True, "new_stem"),
            ("mystex", "NSAID", False, "indications"),
            (None, None, False, None),
        ],
    )


def test_suggestions_recover_held_out_keywords(spark, sample, tmp_path):
    keywords = run_duckdb_query(
        sample, "SELECT * FROM drug_keywords ORDER BY priority"
    )[1]
    class_sizes = Counter(drug_class for *_, drug_class in keywords)
    held_out = [row for row in keywords if class_sizes[row[2]] > 4][::4]
    tables = {
        "medications": run_duckdb_query(sample, "SELECT * FROM medications")[1],
        "drug_keywords": [row for row in keywords if row not in held_out],
    }
    expected_classes = {
        keyword.lower(): drug_class for _, keyword, drug_class in held_out
    }
    suggestions = modelling.drug_class_suggestions(
        spark, write_tables(tmp_path, tables)
    ).collect()
    recovered = [
        keyword in row.suggested_keyword and row.suggested_class == drug_class
        for row in suggestions
        for keyword, drug_class in expected_classes.items()
        if keyword in row.medication.lower()
    ]
    assert len(recovered) > 20 and np.mean(recovered) > 0.9
