"""Data quality scorecard: row counts, violation rates and quality scores.

All metrics for a table are computed in a single aggregation pass. The score subtracts violations,
not records, so a record that violates two rules counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosewatch.functions.sql import aggregate_to_rows, exprs, literal, percent
from dosewatch.operators.joins import union_all
from dosewatch.quality.rules import (
    RULES,
    Rule,
    prepare_rule_inputs,
    group_rules_by_table,
)
from dosewatch.schema import TABLES
from dosewatch.sources.folder import TableSource

TOTAL = "TOTAL"

# Medication subsets for which the reason code null rate is reported. Missing codes are common and
# expected, so they are not rule violations and do not affect the score.
_REASONCODE_POPULATIONS = {"overall": "true", "active": "stop IS NULL"}


def count_table_rows(tables: TableSource) -> DataFrame:
    """Return the `row_count` of each of the seven tables, plus a grand total."""
    counts = union_all(
        tables[name]
        .selectExpr("count(*) AS rows")
        .selectExpr(f"explode(array('{name}', '{TOTAL}')) AS table_name", "rows")
        for name in TABLES
    )
    return counts.groupBy("table_name").agg(*exprs("sum(rows) AS row_count"))


def summarise_rule_results(
    tables: TableSource, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each rule's `violations`, `applicable` row count and violation `rate` in percent."""

    def build_summary_sql(rule: Rule) -> str:
        return (
            f"{literal(rule.name)} AS check_name, {literal(rule.table)} AS table_name,"
            f" {literal(rule.category)} AS category, count_if({rule.violated}) AS violations,"
            f" count_if({rule.population}) AS applicable"
        )

    results = union_all(
        aggregate_to_rows(
            prepare_rule_inputs(tables, name, table_rules),
            map(build_summary_sql, table_rules),
        )
        for name, table_rules in group_rules_by_table(rules).items()
    )
    return results.selectExpr(
        "*", f"zeroifnull({percent('violations', 'applicable')}) AS rate"
    )


def compute_quality_score(
    tables: TableSource, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row with `total_rows`, `violations` and a percentage `score` (null if no rows)."""
    rules_by_table = {**{name: [] for name in TABLES}, **group_rules_by_table(rules)}
    totals = union_all(
        prepare_rule_inputs(tables, name, table_rules).selectExpr(
            f"{_violation_count_sql(table_rules)} AS broken_rules"
        )
        for name, table_rules in rules_by_table.items()
    ).selectExpr(
        "count(*) AS total_rows", "zeroifnull(sum(broken_rules)) AS violations"
    )
    return totals.selectExpr(
        "*", f"{percent('total_rows - violations', 'total_rows')} AS score"
    )


def compute_reasoncode_null_rates(medications: DataFrame) -> DataFrame:
    """Compute the reason code null count and rate, `overall` and for `active` medications."""
    count_exprs = (
        f"'{label}' AS population, count_if({predicate}) AS fills,"
        f" count_if({predicate} AND reasoncode IS NULL) AS missing"
        for label, predicate in _REASONCODE_POPULATIONS.items()
    )
    counts = aggregate_to_rows(medications, count_exprs)
    return counts.selectExpr("*", f"{percent('missing', 'fills')} AS percent")


def validation_report(
    tables: TableSource, violation_log: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build the full scorecard, one row per metric, counting violations from a persisted log.

    Each table and `violation_log` contribute partial numerators (`amount`) and denominators
    (`base`), which are summed in a single aggregation.
    """
    rules_by_table = group_rules_by_table(rules)
    partial_metrics = [
        _compute_table_metrics(tables, name, rules_by_table.get(name, []))
        for name in TABLES
    ]
    rule_metric = _metric_sql("check", "check_name", "table_name", amount="count")
    score_penalty = _metric_sql(
        "overall", "'quality_score'", literal(TOTAL), amount="-count"
    )
    violation_counts = violation_log.groupBy("check_name", "table_name").count()
    partial_metrics.append(
        violation_counts.selectExpr(
            f"inline(array(struct({rule_metric}), struct({score_penalty})))"
        )
    )
    return (
        union_all(partial_metrics)
        .groupBy("section", "item", "table_name")
        .agg(*exprs("sum(amount) AS amount", "sum(base) AS base"))
        .selectExpr(
            "*",
            f"IF(section = 'check' AND base = 0, 0, {percent('amount', 'base')}) AS percent",
        )
        .coalesce(1)
        .sortWithinPartitions("section", "item", "table_name")
    )


def compute_quality_trend(
    tables: TableSource, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute the quality score per event table and month, to show when violations occurred."""
    records = union_all(
        prepare_rule_inputs(tables, name, table_rules).selectExpr(
            f"'{name}' AS table_name",
            f"trunc(date({TABLES[name].event_time}), 'month') AS month",
            f"{_violation_count_sql(table_rules)} AS broken_rules",
        )
        for name, table_rules in group_rules_by_table(rules).items()
        if TABLES[name].event_time
    )
    monthly_counts = records.groupBy("table_name", "month").agg(
        *exprs(
            "count(*) AS row_count",
            "sum(broken_rules) AS violations",
            "count_if(broken_rules > 0) AS flagged_rows",
        )
    )
    return monthly_counts.selectExpr(
        "*", f"{percent('row_count - violations', 'row_count')} AS score"
    )


def _compute_table_metrics(
    tables: TableSource, name: str, rules: Sequence[Rule]
) -> DataFrame:
    table, total = literal(name), literal(TOTAL)
    metrics = [
        _metric_sql("rows", "'row_count'", table, amount="count(*)"),
        _metric_sql("rows", "'row_count'", total, amount="count(*)"),
        _metric_sql(
            "overall", "'quality_score'", total, amount="count(*)", base="count(*)"
        ),
    ]
    for rule in rules:
        applicable_count = f"count_if({rule.population})"
        metrics.append(
            _metric_sql(
                "check", literal(rule.name), table, amount="0", base=applicable_count
            )
        )
    if name == "medications":
        for label, predicate in _REASONCODE_POPULATIONS.items():
            null_count = f"count_if({predicate} AND reasoncode IS NULL)"
            row_count = f"count_if({predicate})"
            metrics.append(
                _metric_sql("reasoncode", literal(label), table, null_count, row_count)
            )
    return aggregate_to_rows(prepare_rule_inputs(tables, name, rules), metrics)


def _metric_sql(
    section: str, item: str, table: str, amount: str, base: str = "NULL"
) -> str:
    return (
        f"'{section}' AS section, {item} AS item, {table} AS table_name,"
        f" bigint({amount}) AS amount, bigint({base}) AS base"
    )


def _violation_count_sql(rules: Sequence[Rule]) -> str:
    return " + ".join(["0", *(f"IF({rule.violated}, 1, 0)" for rule in rules)])
