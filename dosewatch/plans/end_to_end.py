"""End-to-end pipelines that produce findings from a CSV export or from change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses.adherence import AdherencePolicy, medication_adherence
from dosewatch.analyses.exposure import adverse_events
from dosewatch.analyses.interactions import drug_interactions
from dosewatch.analyses.review import SENSITIVE_SETTING, ReviewSetting, write_review
from dosewatch.corrections.changes import APPLIED_CHANGES_TABLE, apply_feeds
from dosewatch.corrections.impact import diff_findings
from dosewatch.functions.clinical import ALLOWED_GAP_DAYS
from dosewatch.functions.sql import constant_table, exprs
from dosewatch.ingest.load import load_deliveries
from dosewatch.operators.joins import union_all
from dosewatch.parallel import run_concurrently
from dosewatch.plans.locations import open_tables, open_target
from dosewatch.quality.log import validation_log
from dosewatch.quality.scorecard import validation_report
from dosewatch.schema import CHANGE_FEEDS, TABLES
from dosewatch.sources.export import read_export
from dosewatch.sources.folder import Folder


def export_to_findings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    gap_days: int = ALLOWED_GAP_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Load, validate and score an export, run the three analyses, and return output counts.

    The tables, load report, log and findings are published as one release, so readers never see a
    mix of outputs from different runs. Each is then registered as a SQL view of the same name:
    temporary by default, or persistent in the catalog database `database` if given.
    """
    with open_target(spark, target, "findings").draft() as release:
        load_deliveries(read_export(open_tables(spark, data_dir)), release)
        tables = {name: release[name] for name in TABLES}
        findings = _write_findings(tables, release, AdherencePolicy(gap_days=gap_days))
    release.register_views(database)
    return _count_outputs(spark, {**tables, **findings})


def export_safety_review(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lists: str | None = None,
    gap_days: int = SENSITIVE_SETTING.gap_days,
    visit_classes: tuple[str, ...] = SENSITIVE_SETTING.visit_classes,
    tiers: tuple[int, int] = SENSITIVE_SETTING.tiers,
) -> DataFrame:
    """Load and publish an export, then run `safety_review` on the loaded patients.

    The curated drug lists are read from the folder `lists`, which defaults to `data_dir`.
    """
    releases = open_target(spark, target, "review")
    with releases.draft() as release:
        load_deliveries(read_export(open_tables(spark, data_dir)), release)
    target_dir = releases.root.path
    return safety_review(
        spark, target_dir, target_dir, lists or data_dir, gap_days, visit_classes, tiers
    )


def safety_review(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lists: str | None = None,
    gap_days: int = SENSITIVE_SETTING.gap_days,
    visit_classes: tuple[str, ...] = SENSITIVE_SETTING.visit_classes,
    tiers: tuple[int, int] = SENSITIVE_SETTING.tiers,
) -> DataFrame:
    """Review all stored patients against curated drug lists under standard and sensitive settings.

    `gap_days`, `visit_classes` and `tiers` configure the site-specific sensitive setting. The drug
    lists are read from the folder `lists`, which defaults to `data_dir`. The review is published
    together with its findings.
    """
    settings = {
        "standard": ReviewSetting(),
        "sensitive": ReviewSetting(gap_days, visit_classes, tiers),
    }
    tables = open_tables(spark, data_dir)
    drug_lists = open_tables(spark, lists or data_dir)
    with open_target(spark, target, "review").draft() as release:
        return write_review(tables, drug_lists, settings, release)


def corrections_to_findings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feeds: tuple[str, ...] = CHANGE_FEEDS,
) -> DataFrame:
    """Merge change feeds, rerun validation and the analyses, and report whose findings changed.

    The medications, log and findings are published as one release. When `target` is `data_dir`,
    each run builds on the previous one, and feeds can be replayed or applied in any order.
    """
    source_tables = open_tables(spark, data_dir)
    with open_target(spark, target, "findings").draft() as release:
        apply_feeds(
            source_tables, {name: source_tables[name] for name in feeds}, release
        )
        tables = {name: source_tables[name] for name in TABLES if name in source_tables}
        tables["medications"] = release["medications"]
        findings = _write_findings(tables, release, AdherencePolicy())
        changed_findings = diff_findings(
            source_tables, release[APPLIED_CHANGES_TABLE], findings
        )
        return release.write("changed_findings", changed_findings)


def _write_findings(
    tables: dict[str, DataFrame], out: Folder, policy: AdherencePolicy
) -> dict[str, DataFrame]:
    visits = tables["encounters"]
    fills = tables["medications"]
    patients = tables["patients"]
    outputs: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        outputs[name] = out.write(name, df)

    def validate() -> None:
        write("validation_log", validation_log(tables))
        if all(name in tables for name in TABLES):
            write(
                "validation_report",
                validation_report(tables, outputs["validation_log"]),
            )

    steps = {
        "validation": validate,
        "adherence": lambda: write(
            "medication_adherence", medication_adherence(fills, patients, policy)
        ),
        "exposure": lambda: write(
            "adverse_events", adverse_events(visits, fills, patients)
        ),
        "interactions": lambda: write(
            "drug_interactions", drug_interactions(fills, patients)
        ),
    }
    run_concurrently(out.spark, steps)
    return outputs


def _count_outputs(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    patient_cols = {
        name: "patient_id" for name, df in outputs.items() if "patient_id" in df.columns
    }
    patient_cols["patients"] = "id"
    tagged_outputs = (
        df.selectExpr(
            f"'{name}' AS output_name", f"{patient_cols.get(name, 'NULL')} AS patient"
        )
        for name, df in outputs.items()
    )
    # One placeholder row per output keeps empty outputs in the result and records whether the
    # output has a patient column.
    placeholders = constant_table(
        spark,
        (
            {"output_name": name, "has_patients": name in patient_cols}
            for name in outputs
        ),
        "output_name string, has_patients boolean",
    )
    return (
        union_all([placeholders, *tagged_outputs])
        .groupBy("output_name")
        .agg(
            *exprs(
                "count(*) - 1 AS row_count",
                "IF(bool_or(has_patients), count(DISTINCT patient), NULL) AS patient_count",
            )
        )
    )
