"""Load an export into typed tables: validate everything first, then write the valid data.

The export is parsed once into a staging table, which the checks run against. The manifest records
which files to load and their starting ids. The typed tables are built from both.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.ingest import constraints
from dosewatch.ingest.constraints import ALL_TABLES
from dosewatch.ingest.records import (
    LOCATION_COLUMNS,
    filter_by_tables,
    parse_records,
    typed_columns_sql,
)
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.operators.ordered import with_running_aggregates, with_row_number, total
from dosewatch.parallel import run_concurrently
from dosewatch.schema import Table
from dosewatch.sources.export import FILE_KEYS, Export
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import SizedTable, materialize, estimate_size

log = logging.getLogger(__name__)

# One row per delivery and table: status, records, bad_records, rows_loaded and first_id.
MANIFEST_TABLE = "load_manifest"
# One row per violation: location, column_name and fault. Field values are never included.
VIOLATIONS_TABLE = "load_faults"


def load_table(export: Export, table: Table, output: Folder) -> DataFrame:
    """Write one typed table with its manifest and violations, and return the manifest.

    Loading is all-or-nothing per file. Types, required columns, lengths and the primary key are
    validated; foreign keys are not.
    """
    return _load_tables(export, [table], output, whole_deliveries=False)


def load_deliveries(export: Export, output: Folder) -> DataFrame:
    """Write all seven typed tables with their manifest and violations, and return the manifest.

    A delivery is loaded only if all its files are present and no record violates a constraint, so
    the tables never contain an event without its patient or visit.
    """
    return _load_tables(export, ALL_TABLES, output, whole_deliveries=True)


def load_valid_records(export: Export, table: Table, output: Folder) -> DataFrame:
    """Write the valid records to one typed table, record the violations, and return the table.

    An invalid record is skipped without rejecting its file. Keys are not validated. Surrogate ids
    number the valid records from 1, ordered by delivery and line.
    """
    validated = materialize(
        parse_records(export, [table])
        .selectExpr("*", f"{constraints.record_violations_sql(table)} AS faults")
        .selectExpr(
            *LOCATION_COLUMNS, "faults", "IF(size(faults) = 0, fields, NULL) AS fields"
        )
        .selectExpr(*LOCATION_COLUMNS, "faults", *typed_columns_sql(table))
    )
    output.write(
        VIOLATIONS_TABLE, validated.selectExpr(*LOCATION_COLUMNS, "inline(faults)")
    )
    valid_df = validated.filter("size(faults) = 0")
    if table.numbered:
        order_by = ["delivery_id", "line_no"]
        valid_df = with_row_number(
            valid_df, ["file_name"], order_by, "rows_before", ends_in_counter=True
        )
        valid_df = valid_df.selectExpr("*", "1 + rows_before AS id")
    loaded_df = output.write(table.name, valid_df.select(*table.columns))
    invalid_count, total_count = validated.selectExpr(
        "count_if(size(faults) > 0)", "count(*)"
    ).first()
    log.info("Loaded %d rows into %s", total_count - invalid_count, table.name)
    if invalid_count:
        log.warning(
            "Set aside %d records; see %s",
            invalid_count,
            output.table_path(VIOLATIONS_TABLE),
        )
    return loaded_df


def _load_tables(
    export: Export, tables: Sequence[Table], output: Folder, whole_deliveries: bool
) -> DataFrame:
    records = materialize(parse_records(export, tables), partition_by="file_name")
    record_counts = records.groupBy(*FILE_KEYS).agg(F.expr("count(*) AS records"))
    files = materialize(
        export.files.join(record_counts, FILE_KEYS, "left").fillna(0, ["records"])
    )
    expected_files = _list_expected_files(files, tables)
    violation_dfs = [
        constraints.find_field_violations(records, tables),
        constraints.find_missing_columns(files, tables),
    ]
    if not all(table.numbered for table in tables):
        violation_dfs.append(constraints.find_duplicate_id_violations(records))
    if whole_deliveries:
        orphans = constraints.find_orphan_records(records)
        violation_dfs.append(
            orphans.selectExpr(*LOCATION_COLUMNS, "column_name", "'no_parent' AS fault")
        )
        violation_dfs.append(
            expected_files.filter("records IS NULL").selectExpr(
                *FILE_KEYS, "'no_file' AS fault"
            )
        )
    else:
        expected_files = expected_files.filter("records IS NOT NULL")

    violations = output.write(VIOLATIONS_TABLE, union_all(violation_dfs))
    manifest = output.write(MANIFEST_TABLE, _build_manifest(expected_files, violations))
    passed = estimate_size(manifest.filter("rows_loaded > 0"))
    jobs = {
        table.name: partial(_write_table, records, passed, table, output)
        for table in tables
    }
    run_concurrently(
        output.spark, {**jobs, "report": partial(_log_load_summary, manifest, output)}
    )
    return manifest


def _list_expected_files(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one row per delivery and table; `records` is null if the file is missing."""
    file_structs = (
        f"struct('{table.name}' AS table_name, '{table.file_name}' AS file_name,"
        f" {table.numbered} AS numbered,"
        f" max(IF(file_name = '{table.file_name}', records, NULL)) AS records)"
        for table in tables
    )
    deliveries = files.groupBy("delivery_id").agg(
        F.expr(f"array({', '.join(file_structs)}) AS files")
    )
    return deliveries.selectExpr("delivery_id", "inline(files)")


def _build_manifest(expected_files: DataFrame, violations: DataFrame) -> DataFrame:
    invalid_files = violations.groupBy(*FILE_KEYS).agg(
        *exprs(
            "count(DISTINCT line_no) AS bad_lines",
            "bool_or(fault = 'no_column') AS bad_header",
        )
    )
    file_statuses = (
        expected_files.join(invalid_files, FILE_KEYS, "left")
        .selectExpr(
            "*", "count(bad_lines) OVER (PARTITION BY delivery_id) > 0 AS refused"
        )
        .fillna(0, ["records", "bad_lines"])
        .selectExpr("*", "IF(refused, 0, records) AS rows_loaded")
    )
    with_offsets = with_running_aggregates(
        materialize(file_statuses),
        ["table_name"],
        ["delivery_id"],
        rows_before=total("rows_loaded"),
    )
    return with_offsets.selectExpr(
        "delivery_id",
        "table_name",
        "IF(refused, 'refused', 'loaded') AS status",
        "records",
        "IF(bad_header, records, bad_lines) AS bad_records",
        "rows_loaded",
        "IF(numbered AND rows_loaded > 0, rows_before + 1, NULL) AS first_id",
    )


def _write_table(
    records: DataFrame, passed: SizedTable, table: Table, output: Folder
) -> None:
    valid_deliveries = passed.rows.filter(f"table_name = '{table.name}'").select(
        "delivery_id", "first_id"
    )
    typed_df = lookup_join(
        filter_by_tables(records, [table]),
        replace(passed, rows=valid_deliveries),
        ["delivery_id"],
    ).selectExpr("delivery_id", "line_no", "first_id", *typed_columns_sql(table))
    if table.numbered:
        typed_df = with_row_number(
            typed_df, ["delivery_id"], ["line_no"], "rows_before", ends_in_counter=True
        )
        typed_df = typed_df.selectExpr("*", "first_id + rows_before AS id")
    output.write(table.name, typed_df.selectExpr(*table.columns))


def _log_load_summary(manifest: DataFrame, output: Folder) -> None:
    totals = manifest.groupBy("table_name").agg(
        *exprs("sum(rows_loaded) AS rows", "count_if(status = 'refused') AS refused")
    )
    for table_name, row_count, rejected_count in sorted(totals.collect()):
        log.info("Loaded %d rows into %s", row_count, table_name)
        if rejected_count:
            violations_path = output.table_path(VIOLATIONS_TABLE)
            log.warning(
                "Refused %d deliveries of %s; see %s",
                rejected_count,
                table_name,
                violations_path,
            )
