"""Schema constraint and referential integrity checks for the stored tables.

The loader rejects invalid records, but corrections are merged without foreign key checks, and
Parquet does not enforce constraints on other writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewatch.functions.sql import aggregate_to_rows, constant_table, exprs
from dosewatch.operators.joins import salted_join, union_all
from dosewatch.schema import TABLES, Table
from dosewatch.sources.folder import TableSource

_CONSTRAINT_KEYS = ["table_name", "column_name", "kind"]


def audit_constraints(tables: TableSource) -> DataFrame:
    """Return one row per schema constraint with its `offending_rows` count.

    `kind` is required, max_length, primary_key or foreign_key. Every row that shares a duplicate id
    counts as a violation.
    """
    value_checks = (
        _check_value_constraints(tables[name], table) for name, table in TABLES.items()
    )
    return union_all([*value_checks, _check_key_constraints(tables)])


def find_encounter_patient_mismatches(tables: TableSource) -> DataFrame:
    """Find events that reference another patient's encounter, which foreign keys cannot catch."""
    events = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "string(id) AS record_id",
            "patient_id",
            "encounter_id",
        )
        for name in (
            "conditions",
            "medications",
            "observations",
            "careplans",
            "allergies",
        )
    ).filter("encounter_id IS NOT NULL")
    encounter_patients = tables["encounters"].selectExpr(
        "id AS encounter_id", "patient_id AS encounter_patient_id"
    )
    return (
        salted_join(events, encounter_patients, ["encounter_id"])
        .filter("patient_id != encounter_patient_id")
        .selectExpr(*events.columns, "encounter_patient_id")
    )


def _check_value_constraints(df: DataFrame, table: Table) -> DataFrame:
    checks = [
        (f.name, "required", f"{f.name} IS NULL") for f in table.fields if f.required
    ]
    length_limited = (field for field in table.fields if field.limit)
    checks += [
        (f.name, "max_length", f"length(rtrim({f.name})) > {f.limit}")
        for f in length_limited
    ]
    agg_exprs = (
        f"'{table.name}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,"
        f" count_if({predicate}) AS offending_rows"
        for column, kind, predicate in checks
    )
    return aggregate_to_rows(df, agg_exprs)


def _check_key_constraints(tables: TableSource) -> DataFrame:
    """Check all primary and foreign key constraints together, without a join.

    Key values are pre-aggregated, which reduces a hot key to one row per column. A window over each
    value then counts its occurrences as a primary key, to detect duplicate ids and orphaned
    foreign keys.
    """
    keys = {
        name: {"id": name, **{f.name: f.parent for f in table.fields if f.parent}}
        for name, table in TABLES.items()
    }

    def unpivot_keys(name: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{key}', '{parent}', string({key})" for key, parent in keys[name].items()
        )
        stack_expr = (
            f"stack({len(keys[name])}, {stack_args}) AS (column_name, owner, value)"
        )
        return tables[name].selectExpr(f"'{name}' AS table_name", stack_expr)

    key_values = union_all(map(unpivot_keys, keys)).filter("value IS NOT NULL")
    pk_count_expr = "sum(IF(column_name = 'id', count, 0)) OVER (PARTITION BY owner, value) AS holders"
    key_counts = (
        key_values.groupBy(*key_values.columns).count().selectExpr("*", pk_count_expr)
    )
    violations = key_counts.filter("IF(column_name = 'id', holders > 1, holders = 0)")
    constraints = constant_table(
        key_values.sparkSession,
        (
            {"table_name": name, "column_name": key}
            for name in keys
            for key in keys[name]
        ),
        "table_name string, column_name string",
    )
    return (
        union_all([constraints, violations])
        .selectExpr("*", "IF(column_name = 'id', 'primary_key', 'foreign_key') AS kind")
        .groupBy(*_CONSTRAINT_KEYS)
        .agg(*exprs("zeroifnull(sum(count)) AS offending_rows"))
    )
