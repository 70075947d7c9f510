"""Hand-computed boundary tests for the day-based analyses."""

from __future__ import annotations

from dosewatch.analyses import cohorts, coverage
from tests.support import assert_same_rows, day, make_df

FILLS_SCHEMA = "patient_id string, drug_class string, code string, start timestamp_ntz, stop timestamp_ntz"


def make_classified_fills_df(spark, *fills: tuple):
    """Build fills from (patient ID, drug class, code, start day, stop day or None) tuples."""
    rows = [(*keys, day(start), stop and day(stop)) for *keys, start, stop in fills]
    return make_df(spark, FILLS_SCHEMA, rows)


def test_duplication_requires_two_same_class_products_overlapping_fourteen_days(spark):
    fills_df = make_classified_fills_df(
        spark,
        *[
            ("enough", "a", "x", 0, 20),
            ("enough", "a", "y", 7, 40),
            ("enough", "a", "z", 9, 9),
        ],
        *[("thirteen", "a", "x", 0, 20), ("thirteen", "a", "y", 8, 40)],
        *[("refill", "a", "x", 0, 30), ("refill", "a", "x", 5, 40)],
        *[("classes", "a", "x", 0, 30), ("classes", "b", "y", 0, 30)],
    )
    expected = [("enough", "a", day(7).date(), day(20).date(), 3)]
    assert_same_rows(coverage.therapeutic_duplication(fills_df), expected)


def test_exposure_counts_shared_end_date_once_and_requires_two_products(spark):
    fills_df = make_classified_fills_df(
        spark,
        *[("p", "a", "x", 0, 10), ("p", "a", "x", 5, 10), ("p", "a", "x", 20, 22)],
        *[("p", "b", "y", 10, 21)],
        *[("apart", "a", "x", 0, 9), ("apart", "b", "y", 10, 20)],
        *[("one product", "a", "x", 0, 9), ("one product", "b", "x", 0, 9)],
    )
    rules_df = make_df(spark, "interaction_rules", [(1, "b", "a", "risk")])
    expected = [("p", 1, 3, day(10).date(), day(21).date(), 2)]
    assert_same_rows(coverage.interaction_exposure_days(fills_df, rules_df), expected)


def test_persistence_allows_thirty_day_gaps_and_censors_near_study_end(spark):
    fills_df = make_classified_fills_df(
        spark,
        *[("bridged", "a", "x", 0, 9), ("bridged", "a", "x", 39, 49)],
        *[("broken", "a", "x", 0, 9), ("broken", "a", "x", 40, 49)],
        *[("stopped", "a", "x", 50, 69), ("censored", "a", "x", 51, 70)],
    )
    curve_df = coverage.persistence(fills_df, study_end=day(100).date())
    assert_same_rows(
        curve_df, [("a", 10, 4, 1, 0.75), ("a", 20, 3, 1, 0.5), ("a", 50, 1, 1, 0.0)]
    )


def test_visit_on_treatment_start_date_counts_as_unexposed(spark):
    visits = [("first", "p", day(0), None, "wellness")]
    visits += [
        (str(offset), "p", day(offset), None, "emergency")
        for offset in (9, 10, 29, 200)
    ]
    rates_df = cohorts.self_controlled_rates(
        make_classified_fills_df(spark, ("p", "a", "x", 9, 29)),
        make_df(spark, "patients", [{"id": "p", "deathdate": day(99).date()}]),
        make_df(spark, "encounters", visits),
    )
    assert_same_rows(rates_df, [("a", 1, 20, 2, 80, 1, 8.0)])
