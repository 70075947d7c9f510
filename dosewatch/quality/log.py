"""The validation log: one row per rule and violating record, with an id and a timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from dosewatch.functions.sql import constant_table, literal
from dosewatch.operators.ordered import with_row_number
from dosewatch.quality.rules import RULES, Rule, find_violations
from dosewatch.sources.folder import TableSource
from dosewatch.sources.scratch import materialize

RULE_KEY = ["check_name", "table_name"]


def validation_log(
    tables: TableSource,
    rules: Sequence[Rule] = RULES,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Return rule violations with a sequential `id` and a `detected_at` timestamp.

    Ids start at 1 and are assigned in rule order. `detected_at` defaults to the current UTC time.
    """
    detected_at = detected_at or datetime.now(timezone.utc).replace(tzinfo=None)
    violations = materialize(find_violations(tables, rules))
    numbered = with_row_number(violations, RULE_KEY, ["record_id"], "rows_before")
    return numbered.join(
        _compute_rule_start_ids(violations, rules), RULE_KEY
    ).selectExpr(
        "first_id + rows_before AS id",
        *violations.columns,
        f"{literal(detected_at)} AS detected_at",
    )


def _compute_rule_start_ids(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    count_rows = violations.groupBy(*RULE_KEY).count().collect()
    counts_by_rule = {(name, table): count for name, table, count in count_rows}
    rows, next_id = [], 1
    for rule in rules:
        rows.append(
            {"check_name": rule.name, "table_name": rule.table, "first_id": next_id}
        )
        next_id += counts_by_rule.get((rule.name, rule.table), 0)
    schema = "check_name string, table_name string, first_id bigint"
    return constant_table(violations.sparkSession, rows, schema)
