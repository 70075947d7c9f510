"""Medication exposure at emergency and inpatient visits, used as a proxy for adverse events.

An exposure is a fill that was active at a visit's start time and was not prescribed at that visit.
Exposure counts refer to fills, not distinct drugs. Only `adverse_events` returns individual
exposures; the summaries count them without generating visit-fill pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.visits import acute_visits, join_registered_patients
from dosewatch.functions.clinical import (
    ACUTE_CLASSES,
    POLYPHARMACY_TIERS,
    polypharmacy_tier,
)
from dosewatch.operators.intervals import (
    contains_sql,
    count_active,
    count_points,
    grid_join_active,
    trim_overlaps,
)
from dosewatch.operators.joins import lookup_join, salted_join, union_all
from dosewatch.operators.ordered import top_k_rows
from dosewatch.operators.skew import SALT, detect_skew
from dosewatch.sources.scratch import materialize

MEDICATION_COUNT_COL = "concurrent_medication_count"


def get_registered_acute_visits(
    encounters: DataFrame,
    patients: DataFrame,
    *extra_cols: str,
    classes: tuple[str, ...] = ACUTE_CLASSES,
) -> DataFrame:
    """Return the acute visits of registered patients, materialized for reuse."""
    return materialize(
        join_registered_patients(
            acute_visits(encounters, extra_cols, classes), patients
        )
    )


def count_exposures(
    visits: DataFrame,
    medications: DataFrame,
    per: Sequence[str] = (),
    name: str = "exposures",
) -> DataFrame:
    """Return visits with at least one exposure, with the exposure count in column `name`.

    If `per` is given, counts are grouped by visit and those medication columns.
    """
    fills = medications.selectExpr("id", "patient_id", *per, "start", "stop")
    return _count_net_exposures(
        visits, fills, _get_same_visit_fills(visits, medications, per), per, name
    )


def count_exposed_products(
    visits: DataFrame, medications: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Like `count_exposures`, but count distinct medication codes in a `products` column."""
    product_keys = ["patient_id", *per, "code"]
    fills = medications.selectExpr("id", *product_keys, "start", "stop")
    # After trimming overlaps within each code, the active fill count equals the distinct code count.
    trimmed_fills = materialize(trim_overlaps(fills, product_keys).drop("code"))
    same_visit_fills = _get_same_visit_fills(visits, medications, [*per, "code"])
    same_visit_fills = materialize(
        same_visit_fills.groupBy(
            "encounter_id", "encounter_start", *product_keys
        ).count()
    )
    # Exclude a code if all of its active fills were prescribed at the visit itself.
    excluded = count_active(
        same_visit_fills, fills, product_keys, "encounter_start", "all"
    ).filter("all = count")
    return _count_net_exposures(visits, trimmed_fills, excluded, per, "products")


def compute_medication_burden(
    encounters: DataFrame,
    medications: DataFrame,
    patients: DataFrame,
    tiers: tuple[int, int] = POLYPHARMACY_TIERS,
    classes: tuple[str, ...] = ACUTE_CLASSES,
) -> DataFrame:
    """Return the exposure count and `severity` of each acute visit with at least one exposure."""
    visits = get_registered_acute_visits(
        encounters, patients, "encounterclass", classes=classes
    )
    counts = count_exposures(visits, medications, name=MEDICATION_COUNT_COL)
    return counts.selectExpr(
        "*", f"{polypharmacy_tier(MEDICATION_COUNT_COL, tiers)} AS severity"
    )


def adverse_events(
    encounters: DataFrame,
    medications: DataFrame,
    patients: DataFrame,
    classes: tuple[str, ...] = ACUTE_CLASSES,
    tiers: tuple[int, int] = POLYPHARMACY_TIERS,
) -> DataFrame:
    """Return each exposure with its visit's exposure count and severity, highest counts first."""
    visits = acute_visits(encounters, ["encounterclass"], classes)
    visits = materialize(join_registered_patients(visits, patients, "gender"))
    return (
        _list_exposures(visits, medications)
        .selectExpr(
            "patient_id",
            "gender",
            "encounter_id",
            "encounterclass",
            "encounter_start",
            "code AS medication_code",
            "description AS medication_description",
            MEDICATION_COUNT_COL,
            f"{polypharmacy_tier(MEDICATION_COUNT_COL, tiers)} AS severity",
        )
        .orderBy(
            F.desc(MEDICATION_COUNT_COL),
            "encounter_start",
            "encounter_id",
            "medication_code",
        )
    )


def summarize_burden(burden: DataFrame) -> DataFrame:
    """Return a single-row summary of the output of `compute_medication_burden`."""
    return burden.selectExpr(
        "count(*) AS flagged_encounters",
        "count_if(encounterclass = 'emergency') AS emergency_encounters",
        "count_if(encounterclass = 'inpatient') AS inpatient_encounters",
        f"zeroifnull(sum({MEDICATION_COUNT_COL})) AS exposure_rows",
        f"max({MEDICATION_COUNT_COL}) AS max_concurrent_medications",
    )


def severity_distribution(burden: DataFrame) -> DataFrame:
    """Count the encounters in each severity tier."""
    return burden.groupBy("severity").agg(F.expr("count(*) AS encounters"))


def sample_per_tier(
    burden: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of `sample_size` visits from each severity tier.

    The visits with the lowest seeded hash are selected. Each Spark task keeps only `sample_size`
    rows per tier before the shuffle, which avoids moving a whole tier into one partition.
    """
    burden = materialize(
        burden.select("encounter_id", "patient_id", "severity", MEDICATION_COUNT_COL)
    )
    window_spec = (
        f"PARTITION BY severity ORDER BY xxhash64({seed}, encounter_id), encounter_id"
    )
    sampled = burden.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS draw"
    ).filter(f"draw <= {sample_size}")
    with_tier_counts = sampled.join(severity_distribution(burden), "severity")
    return with_tier_counts.selectExpr(*burden.columns, "encounters AS tier_visits")


def top_implicated_drugs(
    encounters: DataFrame, medications: DataFrame, patients: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` products with the most exposures."""
    visits = get_registered_acute_visits(encounters, patients)
    fills = medications.select("id", "patient_id", "description", "start", "stop")
    active_counts = count_points(
        fills, visits, ["patient_id"], "encounter_start", by=["description"]
    )
    same_visit_fills = _get_same_visit_fills(visits, medications, ["description"])
    exposure_counts = (
        union_all(
            [active_counts, same_visit_fills.selectExpr("description", "-1 AS points")]
        )
        .groupBy(F.expr("description AS medication_description"))
        .agg(F.expr("sum(points) AS exposure_rows"))
        .filter("exposure_rows > 0")
    )
    return top_k_rows(exposure_counts, k, "-exposure_rows", "medication_description")


def _list_exposures(visits: DataFrame, medications: DataFrame) -> DataFrame:
    """Return one row per exposure, with its visit's exposure count.

    The exposures are materialized because the downstream sort reads its input twice.
    """
    fills = medications.selectExpr(
        "id",
        "patient_id",
        "encounter_id AS prescribed_at",
        "code",
        "description",
        "start",
        "stop",
    )
    skew = detect_skew(fills, ["patient_id"])
    active_fills, cell_keys = grid_join_active(
        visits, fills, ["patient_id"], "encounter_start", skew
    )
    # Include the join keys in PARTITION BY so the window can reuse the join's partitioning.
    count_expr = f"count(*) OVER (PARTITION BY {', '.join(['patient_id', *cell_keys])}, encounter_id)"
    exposures = materialize(
        active_fills.filter("prescribed_at != encounter_id").selectExpr(
            *visits.columns,
            "code",
            "description",
            *cell_keys,
            f"{count_expr} AS {MEDICATION_COUNT_COL}",
        )
    )
    if skew is None:
        return exposures
    # Skewed patient keys only have partial counts per salt so far; sum them for each visit.
    salted = exposures.filter(f"{SALT} > 0").drop(MEDICATION_COUNT_COL)
    salted_keys = ["encounter_id", SALT]
    total_expr = (
        f"sum(count) OVER (PARTITION BY encounter_id) AS {MEDICATION_COUNT_COL}"
    )
    totals = salted.groupBy(salted_keys).count().selectExpr(*salted_keys, total_expr)
    return exposures.filter(f"{SALT} = 0").unionByName(salted.join(totals, salted_keys))


def _count_net_exposures(
    visits: DataFrame,
    intervals: DataFrame,
    excluded: DataFrame,
    per: Sequence[str],
    name: str,
) -> DataFrame:
    """Count active `intervals` minus `excluded` rows by visit and `per`; keep positive counts."""
    keys, probes = ["patient_id", *per], visits
    if per:
        first_starts = intervals.groupBy(*keys).agg(F.expr("min(start) AS _since"))
        probes = lookup_join(visits, first_starts, ["patient_id"]).filter(
            "_since <= encounter_start"
        )
        probes = materialize(probes.drop("_since"))
    return (
        count_active(probes, intervals, keys, "encounter_start", "_active")
        .filter("_active > 0")
        .join(
            excluded.groupBy("encounter_id", *per).count(),
            ["encounter_id", *per],
            "left",
        )
        .selectExpr(*visits.columns, *per, f"_active - zeroifnull(count) AS {name}")
        .filter(f"{name} > 0")
    )


def _get_same_visit_fills(
    visits: DataFrame, medications: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Return fills that were active at the start of the visit at which they were prescribed.

    These are not exposures and must be subtracted from active fill counts.
    """
    join_keys = ["encounter_id", "patient_id"]
    fills = medications.selectExpr("id", *join_keys, "start", "stop", *extra_cols)
    visit_starts = visits.selectExpr(*join_keys, "encounter_start")
    return salted_join(fills, visit_starts, join_keys).filter(
        contains_sql("encounter_start")
    )
