"""Schema constraint checks that return the violating records.

Parquet does not enforce type, NOT NULL, length or key constraints, so the loader checks them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosewatch.functions import csv_text
from dosewatch.functions.sql import exprs, literal, evaluate_once
from dosewatch.ingest.records import (
    LOCATION_COLUMNS,
    header_names_sql,
    filter_by_tables,
    case_by_file_sql,
)
from dosewatch.operators.joins import lookup_join
from dosewatch.schema import TABLES, TEXT, Table
from dosewatch.sources.export import FILE_KEYS
from dosewatch.sources.export_columns import get_required_columns

ALL_TABLES = tuple(TABLES.values())
# Tables whose primary key comes from the export.
KEYED_TABLES = tuple(table for table in ALL_TABLES if not table.numbered)
# Maps each foreign key column to the parent table whose Id it references.
PARENT_TABLES = {
    c.name: TABLES[c.parent]
    for t in ALL_TABLES
    for c in get_required_columns(t)
    if c.parent
}

_IS_PRESENT = "NOT array_contains(absent, rule.name)"


def find_field_violations(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one row per field that is `missing`, `unreadable` or `too_long`."""
    rules = f"explode({case_by_file_sql(tables, _column_rules_sql)}) AS rule"
    return (
        records.selectExpr("*", rules)
        .filter(_IS_PRESENT)
        .selectExpr(
            *LOCATION_COLUMNS,
            "rule.name AS column_name",
            f"{evaluate_once(_violation_sql(tables))} AS fault",
        )
        .filter("fault IS NOT NULL")
    )


def record_violations_sql(table: Table) -> str:
    """Build SQL for a record's array of (column_name, fault) violations, including missing columns."""
    violation = f"IF({_IS_PRESENT}, {_violation_sql([table])}, 'no_column')"
    rule_result = f"struct(rule.name AS column_name, {violation} AS fault)"
    rule_results = f"transform({_column_rules_sql(table)}, rule -> {rule_result})"
    # Lambdas do not support codegen, so a compiled pre-check skips them for valid records.
    first_violation = f"coalesce({', '.join(_violation_sql([table], rule) for rule in _build_rule_structs(table))})"
    return (
        f"IF(size(absent) = 0 AND {first_violation} IS NULL, array(),"
        f" filter({rule_results}, v -> v.fault IS NOT NULL))"
    )


def find_missing_columns(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return a `no_column` violation on line 1 for each loaded column missing from a file's header."""
    missing_columns = (
        f"explode(array_except({header_names_sql(tables)}, coalesce(header, array())))"
    )
    return files.selectExpr(
        *FILE_KEYS,
        "1L AS line_no",
        f"{missing_columns} AS column_name",
        "'no_column' AS fault",
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return one row per file name and duplicated Id, checking within and across deliveries."""
    return (
        _select_record_ids(records, KEYED_TABLES)
        .groupBy("file_name", "record_id", "delivery_id")
        .agg(*exprs("count(*) AS records", "min(line_no) AS line_no"))
        .groupBy("file_name", "record_id")
        .agg(
            *exprs(
                "sum(records) AS occurrences",
                "count(*) AS deliveries",
                "min(delivery_id) AS first_delivery_id",
                "min_by(line_no, delivery_id) AS first_line_no",
            )
        )
        .filter("occurrences > 1")
    )


def find_duplicate_id_violations(records: DataFrame) -> DataFrame:
    """Return a `duplicate_id` violation for every occurrence of a duplicate Id, including the first."""
    ids = _select_record_ids(records, KEYED_TABLES)
    join_keys = ["file_name", "record_id"]
    duplicates = ids.groupBy(*join_keys).count().filter("count > 1")
    return lookup_join(ids, duplicates, join_keys, "left_semi").selectExpr(
        *LOCATION_COLUMNS, "'Id' AS column_name", "'duplicate_id' AS fault"
    )


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Return one row per foreign key value (`missing_id`) with no parent in the same delivery."""
    foreign_keys = ", ".join(
        f"'{key}', '{parent.file_name}', {key}" for key, parent in PARENT_TABLES.items()
    )
    children = records.selectExpr(
        *LOCATION_COLUMNS,
        f"stack({len(PARENT_TABLES)}, {foreign_keys}) AS (column_name, parent_file, missing_id)",
    ).filter("missing_id IS NOT NULL")
    parents = _select_record_ids(records, tuple(PARENT_TABLES.values())).selectExpr(
        "delivery_id", "file_name AS parent_file", "record_id AS missing_id"
    )
    orphans = lookup_join(children, parents.distinct(), parents.columns, "left_anti")
    return orphans.select(*LOCATION_COLUMNS, "column_name", "missing_id")


def _select_record_ids(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return (
        filter_by_tables(records, tables)
        .filter("Id IS NOT NULL")
        .selectExpr(*LOCATION_COLUMNS, "Id AS record_id")
    )


def _column_rules_sql(table: Table) -> str:
    """Encode constraints as data so that one small expression validates every column of every file."""
    return f"array({', '.join(_build_rule_structs(table))})"


def _build_rule_structs(table: Table) -> list[str]:
    return [
        f"struct({index} AS index, '{column.name}' AS name, '{column.type}' AS type,"
        f" {column.required} AS required, int({literal(column.limit)}) AS max_length)"
        for index, column in enumerate(get_required_columns(table))
    ]


def _violation_sql(tables: Sequence[Table], rule: str = "rule") -> str:
    text = f"get(fields, {rule}.index)"
    max_length = f"{rule}.max_length"
    used_types = {
        column.type for table in tables for column in get_required_columns(table)
    }
    type_checks = " ".join(
        f"WHEN {rule}.type = '{value_type}'"
        f" THEN IF({csv_text.is_parseable(text, value_type)}, NULL, 'unreadable')"
        for value_type in csv_text.VALUE_TYPES
        if value_type in used_types
    )
    too_long = (
        f"octet_length({text}) > {max_length} AND length(rtrim({text})) > {max_length}"
    )
    return (
        f"CASE WHEN {text} IS NULL THEN IF({rule}.required, 'missing', NULL)"
        f" WHEN {rule}.type = '{TEXT}' THEN IF({too_long}, 'too_long', NULL) {type_checks} END"
    )
