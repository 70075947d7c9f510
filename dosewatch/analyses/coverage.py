"""Medication coverage: treatment episodes, adherence ratios, persistence and days of overlap.

A fill covers the days from its start through its stop (inclusive), truncated at the end of the
study. Fills that stop before they start are excluded. Fills are merged into spans and all metrics
are computed from the span endpoints, without exploding to one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.exposure import count_exposures
from dosewatch.analyses.interactions import join_interaction_rules
from dosewatch.analyses.visits import acute_visits
from dosewatch.functions.clinical import (
    ALLOWED_GAP_DAYS,
    DAYS_PER_YEAR,
    POLYPHARMACY_TIERS,
    STUDY_END,
)
from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.intervals import IS_VALID_INTERVAL
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.spans import (
    SPAN_DAYS,
    merge_spans,
    overlay_spans,
    summarise_runs,
)
from dosewatch.sources.scratch import materialize

TREATMENT_KEYS = ["patient_id", "drug_class"]


def with_coverage_dates(
    medications: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Add `first_day` and `last_day` to each fill, dropping fills that cover no days."""
    spans = medications.filter(IS_VALID_INTERVAL).selectExpr(
        "*",
        "date(start) AS first_day",
        f"least(date(stop), {literal(study_end)}) AS last_day",
    )
    return spans.filter("first_day <= last_day")


def build_coverage_spans(
    medications: DataFrame,
    keys: Sequence[str],
    study_end: date = STUDY_END,
    max_step: int = 1,
) -> DataFrame:
    """Merge each key's fills into spans whose covered days are at most `max_step` days apart."""
    return merge_spans(with_coverage_dates(medications, study_end), keys, max_step)


def treatment_episodes(
    medications: DataFrame,
    gap_days: int = ALLOWED_GAP_DAYS,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Merge each patient's fills of a product into episodes of continuous treatment."""
    return build_coverage_spans(
        medications, ["patient_id", "code"], study_end, gap_days
    ).withColumnsRenamed(
        {"first_day": "episode_start", "last_day": "episode_end", "spans": "fills"}
    )


def proportion_of_days_covered(
    classified: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient, drug class and year.

    The measurement period runs from the year's first covered day through December 31.
    """
    year_end = "make_date(year, 12, 31)"
    return (
        build_coverage_spans(classified, TREATMENT_KEYS, study_end)
        .selectExpr("*", "explode(sequence(year(first_day), year(last_day))) AS year")
        .selectExpr(
            *TREATMENT_KEYS,
            "year",
            "greatest(first_day, make_date(year, 1, 1)) AS first_day",
            f"least(last_day, {year_end}) AS last_day",
        )
        .groupBy(*TREATMENT_KEYS, "year")
        .agg(
            *exprs(
                f"sum({SPAN_DAYS}) AS covered_days",
                f"datediff({year_end}, min(first_day)) + 1L AS period_days",
            )
        )
        .selectExpr("*", "covered_days / period_days AS proportion")
    )


def monthly_prevalence(classified: DataFrame, study_end: date = STUDY_END) -> DataFrame:
    """Count active and first-time patients per drug class and month."""
    window_spec = f"PARTITION BY {', '.join(TREATMENT_KEYS)} ORDER BY first_day"
    months_expr = (
        "int(months_between(trunc(last_day, 'month'), trunc(first_day, 'month')))"
    )
    return (
        build_coverage_spans(classified, TREATMENT_KEYS, study_end)
        .selectExpr("*", f"lag(last_day) OVER ({window_spec}) AS covered_before")
        .selectExpr("*", f"explode(sequence(0, {months_expr})) AS step")
        .selectExpr("*", "add_months(trunc(first_day, 'month'), step) AS month")
        # Skip months already counted for the previous span to avoid double-counting a patient.
        .filter("covered_before IS NULL OR covered_before < month")
        .groupBy("drug_class", "month")
        .agg(
            *exprs(
                "count(*) AS active_patients",
                "count_if(covered_before IS NULL AND step = 0) AS new_patients",
            )
        )
    )


def persistence(
    classified: DataFrame, gap_days: int = ALLOWED_GAP_DAYS, study_end: date = STUDY_END
) -> DataFrame:
    """Compute Kaplan-Meier curves of patients' first-episode duration, per drug class.

    Episodes ending within `gap_days` of the study end may have continued, so they are censored.
    """
    first_episodes = (
        build_coverage_spans(classified, TREATMENT_KEYS, study_end, gap_days)
        .groupBy(*TREATMENT_KEYS)
        .agg(*exprs("min(first_day) AS first_day", "min(last_day) AS last_day"))
    )
    is_discontinued = f"last_day < {literal(study_end - timedelta(gap_days))}"
    window_spec = "PARTITION BY drug_class ORDER BY duration_days"
    at_risk_expr = f"sum(episodes) OVER ({window_spec} DESC) AS at_risk"
    survival_expr = f"exp(sum(log1p(-stops / at_risk)) OVER ({window_spec}))"
    return (
        first_episodes.groupBy("drug_class", F.expr(f"{SPAN_DAYS} AS duration_days"))
        .agg(*exprs("count(*) AS episodes", f"count_if({is_discontinued}) AS stops"))
        .selectExpr("drug_class", "duration_days", at_risk_expr, "stops")
        .filter("stops > 0")
        .selectExpr("*", f"IF(stops = at_risk, 0D, {survival_expr}) AS survival")
    )


def polypharmacy_periods(
    medications: DataFrame,
    tiers: tuple[int, int] = POLYPHARMACY_TIERS,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Find continuous periods when a patient had at least `tiers[0]` distinct products at once."""
    min_drugs, excessive_threshold = tiers
    product_spans = build_coverage_spans(medications, ["patient_id", "code"], study_end)
    overlaps = overlay_spans(product_spans, ["patient_id"], drugs="1").filter(
        f"drugs >= {min_drugs}"
    )
    periods = summarise_runs(
        overlaps,
        ["patient_id"],
        "max(drugs) AS peak_drugs",
        f"sum(IF(drugs >= {excessive_threshold}, {SPAN_DAYS}, 0)) AS excessive_days",
    )
    return periods.withColumnsRenamed(
        {"first_day": "period_start", "last_day": "period_end"}
    )


def therapeutic_duplication(
    classified: DataFrame, min_days: int = 14, study_end: date = STUDY_END
) -> DataFrame:
    """Find periods when a patient had multiple concurrent products in the same drug class.

    A short overlap is usually a product switch, so a period must last at least `min_days`.
    """
    product_spans = build_coverage_spans(
        classified, [*TREATMENT_KEYS, "code"], study_end
    )
    overlaps = overlay_spans(product_spans, TREATMENT_KEYS, products="1").filter(
        "products > 1"
    )
    return (
        summarise_runs(overlaps, TREATMENT_KEYS, "max(products) AS peak_products")
        .filter(f"{SPAN_DAYS} >= {min_days}")
        .withColumnsRenamed({"first_day": "period_start", "last_day": "period_end"})
    )


def interaction_exposure_days(
    classified: DataFrame, rules: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Count the days when different products cover both sides of a rule, per patient and rule.

    Such a pair exists if and only if each side has an active product and there are at least two
    distinct products overall. A code can belong to both classes, so the overall product count is
    tracked under a separate role.
    """
    group_keys = ["patient_id", "rule_id"]
    role_expr = "explode(IF(in_a AND in_b, array('both'), array(IF(in_a, 'a', 'b'), 'any'))) AS role"
    product_spans = materialize(
        build_coverage_spans(classified, [*TREATMENT_KEYS, "code"], study_end)
    )
    patient_classes = product_spans.selectExpr(
        "patient_id", "drug_class AS partner_class"
    ).distinct()
    candidates = lookup_join(
        join_interaction_rules(product_spans, rules),
        patient_classes,
        patient_classes.columns,
        "left_semi",
    )
    role_spans = candidates.selectExpr("*", role_expr)
    segments = overlay_spans(
        merge_spans(role_spans, [*group_keys, "role", "code"]),
        group_keys,
        side_a="int(role IN ('a', 'both'))",
        side_b="int(role IN ('b', 'both'))",
        products="int(role IN ('any', 'both'))",
    )
    exposed_segments = segments.filter("side_a > 0 AND side_b > 0 AND products > 1")
    return (
        summarise_runs(exposed_segments, group_keys)
        .groupBy(*group_keys)
        .agg(
            *exprs(
                f"sum({SPAN_DAYS}) AS exposed_days",
                "min(first_day) AS first_day",
                "max(last_day) AS last_day",
                "count(*) AS periods",
            )
        )
    )


def acute_visit_rates(
    classified: DataFrame, encounters: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Compute acute visits on covered days per 1,000 patient-years of coverage, by drug class.

    A fill does not count as an exposure for the visit at which it was prescribed.
    """
    time_at_risk = (
        build_coverage_spans(classified, TREATMENT_KEYS, study_end)
        .groupBy(*TREATMENT_KEYS)
        .agg(F.expr("sum(covered_days) AS days"))
        .groupBy("drug_class")
        .agg(*exprs("count(*) AS patients", "sum(days) AS exposed_days"))
    )
    fills = with_coverage_dates(classified, study_end).selectExpr(
        "id", *TREATMENT_KEYS, "encounter_id", "first_day AS start", "last_day AS stop"
    )
    visits = acute_visits(encounters).withColumn(
        "encounter_start", F.to_date("encounter_start")
    )
    visit_counts = (
        count_exposures(visits, fills, per=["drug_class"]).groupBy("drug_class").count()
    )
    return time_at_risk.join(visit_counts, "drug_class", "left").selectExpr(
        *time_at_risk.columns,
        "zeroifnull(count) AS acute_visits",
        f"1000 * {DAYS_PER_YEAR}D * zeroifnull(count) / exposed_days AS rate",
    )
