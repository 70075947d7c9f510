"""Impact analysis: findings added or removed by corrections to the medications table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.adherence import medication_adherence
from dosewatch.analyses.exposure import adverse_events
from dosewatch.analyses.interactions import drug_interactions
from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.parallel import run_concurrently
from dosewatch.quality.rules import select_rules, find_violations
from dosewatch.sources.folder import TableSource
from dosewatch.sources.scratch import materialize, materialize_with_size


def diff_findings(
    baseline: TableSource, applied_changes: DataFrame, findings: TableSource
) -> DataFrame:
    """Count the findings before, after, `added` and `removed` per changed output and subject.

    `findings` holds the validation log and the three analyses after merging `applied_changes` into
    the `baseline` tables. Baseline findings are recomputed only where they can differ: for patients
    whose fills changed, and for the validation rules on medications.
    """
    changed_ids = materialize_with_size(applied_changes.select("id")).for_join()
    changed_fills = union_all(
        [baseline["medications"].join(changed_ids, "id", "left_semi"), applied_changes]
    )
    affected_patients = materialize_with_size(
        changed_fills.select("patient_id").distinct()
    )

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_patients, ["patient_id"], "left_semi")

    fills = materialize(filter_to_affected(baseline["medications"]))
    patients = baseline["patients"]
    visits = filter_to_affected(baseline["encounters"])
    analyses = {
        "medication_adherence": lambda: medication_adherence(fills, patients),
        "adverse_events": lambda: adverse_events(visits, fills, patients),
        "drug_interactions": lambda: drug_interactions(fills, patients),
    }
    diffs = [
        _diff_rows(
            name, "patient_id", findings_before, filter_to_affected(findings[name])
        )
        for name, findings_before in run_concurrently(
            fills.sparkSession, analyses
        ).items()
    ]
    log_before = find_violations(baseline, select_rules(table="medications"))
    log_after = findings["validation_log"].filter("table_name = 'medications'")
    record_key_expr = "concat(table_name, ':', record_id)"
    return union_all(
        [_diff_rows("validation_log", record_key_expr, log_before, log_after), *diffs]
    )


def _diff_rows(
    output_name: str, subject_expr: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare two DataFrames as multisets, using all columns of `before`."""
    combined = before.selectExpr("*", "true AS is_before").union(
        after.selectExpr(*before.columns, "false")
    )
    return (
        combined.groupBy(*before.columns)
        .agg(
            *exprs("count_if(is_before) AS earlier", "count_if(NOT is_before) AS later")
        )
        .groupBy(
            F.lit(output_name).alias("output_name"),
            F.expr(f"{subject_expr} AS subject_id"),
        )
        .agg(
            *exprs(
                "sum(earlier) AS rows_before",
                "sum(later) AS rows_after",
                "sum(greatest(later - earlier, 0)) AS added",
                "sum(greatest(earlier - later, 0)) AS removed",
            )
        )
        .filter("added + removed > 0")
    )
