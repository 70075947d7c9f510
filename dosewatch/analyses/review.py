"""Per-patient safety review using curated drug reference tables and site-specific settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosewatch.analyses.adherence import (
    IS_NON_ADHERENT,
    compute_adherence_pairs,
    apply_class_thresholds,
)
from dosewatch.analyses.drugs import with_drug_class
from dosewatch.analyses.exposure import MEDICATION_COUNT_COL, compute_medication_burden
from dosewatch.analyses.interactions import count_interactions
from dosewatch.functions.clinical import (
    ACUTE_CLASSES,
    ALLOWED_GAP_DAYS,
    POLYPHARMACY_TIERS,
    is_acute,
    polypharmacy_tier,
)
from dosewatch.functions.sql import exprs, literal, literals
from dosewatch.operators.joins import union_all
from dosewatch.parallel import run_concurrently
from dosewatch.sources.folder import Folder, TableSource
from dosewatch.sources.scratch import materialize


@dataclass(frozen=True)
class ReviewSetting:
    """Review parameters: fallback gap threshold, included visit classes and polypharmacy tiers."""

    gap_days: int = ALLOWED_GAP_DAYS
    visit_classes: tuple[str, ...] = ACUTE_CLASSES
    tiers: tuple[int, int] = POLYPHARMACY_TIERS


SENSITIVE_SETTING = ReviewSetting(14, (*ACUTE_CLASSES, "urgentcare"), (3, 6))


def write_review(
    tables: TableSource,
    lookups: TableSource,
    settings: Mapping[str, ReviewSetting],
    output: Folder,
) -> DataFrame:
    """Write `safety_review`, with one row per setting and patient, and its detail tables.

    The details are non-adherent treatments in `review_lapses`, flagged visits in `review_visits`,
    and interacting pair counts per patient and rule in `review_interactions`. Gaps, exposures and
    interactions are each computed once and reused across settings.
    """
    builders = {
        "review_lapses": lambda: _find_lapses(tables, lookups, settings),
        "review_visits": lambda: _find_flagged_visits(tables, settings),
        "review_interactions": lambda: _count_rule_interactions(tables, lookups),
    }
    jobs = {
        name: lambda name=name: output.write(name, builders[name]())
        for name in builders
    }
    lapses, visits, interactions = run_concurrently(output.spark, jobs).values()
    setting_expr = f"explode(array({literals(settings)})) AS setting"
    # Union the findings and aggregate once to avoid three outer joins.
    findings = union_all(
        [
            tables["patients"].selectExpr(
                setting_expr, "id AS patient_id", "true AS is_known"
            ),
            lapses.select("setting", "patient_id", "code"),
            visits.select("setting", "patient_id", MEDICATION_COUNT_COL, "severity"),
            interactions.selectExpr(setting_expr, "patient_id", "pairs"),
        ]
    )
    review = findings.groupBy("setting", "patient_id").agg(
        *exprs(
            "any(is_known) AS is_known",
            "count(code) AS nonadherent_pairs",
            f"count({MEDICATION_COUNT_COL}) AS flagged_encounters",
            f"max_by(severity, {MEDICATION_COUNT_COL}) AS worst_severity",
            "zeroifnull(sum(pairs)) AS interaction_pairs",
            "count(pairs) AS rules_hit",
        )
    )
    return output.write("safety_review", review.filter("is_known").drop("is_known"))


def _find_lapses(
    tables: TableSource, lookups: TableSource, settings: Mapping[str, ReviewSetting]
) -> DataFrame:
    pairs = materialize(
        compute_adherence_pairs(tables["medications"], tables["patients"])
    )
    return union_all(
        apply_class_thresholds(
            pairs, lookups["drug_keywords"], lookups["drug_classes"], setting.gap_days
        )
        .filter(IS_NON_ADHERENT)
        .selectExpr(f"{literal(name)} AS setting", "*")
        for name, setting in settings.items()
    )


def _find_flagged_visits(
    tables: TableSource, settings: Mapping[str, ReviewSetting]
) -> DataFrame:
    classes = tuple(
        sorted({c for setting in settings.values() for c in setting.visit_classes})
    )
    inputs = (tables[name] for name in ("encounters", "medications", "patients"))
    burden = materialize(
        compute_medication_burden(*inputs, classes=classes).drop("severity")
    )
    return union_all(
        burden.filter(is_acute(setting.visit_classes)).selectExpr(
            f"{literal(name)} AS setting",
            "*",
            f"{polypharmacy_tier(MEDICATION_COUNT_COL, setting.tiers)} AS severity",
        )
        for name, setting in settings.items()
    )


def _count_rule_interactions(tables: TableSource, lookups: TableSource) -> DataFrame:
    classified_fills = with_drug_class(tables["medications"], lookups["drug_keywords"])
    group_cols = ("rule_id", "interaction_risk")
    return count_interactions(
        classified_fills, lookups["interaction_rules"], group_cols
    )
