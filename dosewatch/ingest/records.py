"""Parse export lines into records and cast records to typed rows.

A record is a non-empty line after the header. It carries its location in the export and `fields`:
the string values of its table's loaded columns, in schema order. All other columns, such as names,
identity numbers, addresses and billing, are dropped in this first step. Keys are also copied to
top-level columns so that they can be validated without reading every field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dosewatch.functions import csv_text
from dosewatch.functions.sql import literal, literals, evaluate_once
from dosewatch.operators.joins import lookup_join
from dosewatch.schema import ID_LENGTH, NUMBER, SERIAL, TEXT, Field, Table
from dosewatch.sources.export import FILE_KEYS, Export
from dosewatch.sources.export_columns import (
    KEY_HEADERS,
    SPLIT_VALUE_COLUMNS,
    get_header_name,
    get_required_columns,
)
from dosewatch.sources.scratch import SizedTable

LOCATION_COLUMNS = [*FILE_KEYS, "line_no"]
IS_RECORD = "line_no > 1 AND line_text != ''"


def case_by_file_sql(
    tables: Sequence[Table], build_expr: Callable[[Table], str]
) -> str:
    """Build a SQL CASE on `file_name` that selects the matching table's expression."""
    cases = (
        f"WHEN {literal(table.file_name)} THEN {build_expr(table)}" for table in tables
    )
    return f"CASE file_name {' '.join(cases)} END"


def filter_by_tables(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter to rows from the source files of the given tables."""
    return df.filter(f"file_name IN ({literals(table.file_name for table in tables)})")


def split_records(
    lines: DataFrame,
    layouts: DataFrame | SizedTable,
    split_fn: Callable[[str], str] = csv_text.split_line,
) -> DataFrame:
    """Left-join each record to its file's layout and split its fields into the `texts` array."""
    with_layout = lookup_join(lines.filter(IS_RECORD), layouts, FILE_KEYS, "left")
    return with_layout.selectExpr(
        "* EXCEPT (line_text)", f"{evaluate_once(split_fn('line_text'))} AS texts"
    )


def header_names_sql(tables: Sequence[Table]) -> str:
    """Build SQL for the array of column names to load from a row's file."""
    return case_by_file_sql(
        tables, lambda t: f"array({literals(c.name for c in get_required_columns(t))})"
    )


def parse_records(export: Export, tables: Sequence[Table]) -> DataFrame:
    """Parse the source files of the given tables into records in a single pass.

    `absent` lists the loaded columns missing from the file's header; their fields are null. If a
    file has no header, both `absent` and `fields` are null.
    """
    column_names = header_names_sql(tables)
    layouts = filter_by_tables(export.files, tables).selectExpr(
        *FILE_KEYS,
        f"transform({column_names}, name -> int(array_position(header, name)) - 1) AS positions",
        f"array_except({column_names}, header) AS absent",
    )
    # Unroll per field so that Spark can use codegen; a lambda would be interpreted.
    indexes = range(max(len(get_required_columns(table)) for table in tables))
    raw_columns = ", ".join(
        f"get(texts, get(positions, {i})) AS raw_{i}" for i in indexes
    )
    unquoted = (f"{csv_text.unquote(f'raw_{i}')} AS text_{i}" for i in indexes)
    values = ", ".join(csv_text.null_if_marker(f"text_{i}") for i in indexes)
    fields = f"slice(array({values}), 1, array_size(positions))"
    return (
        split_records(
            filter_by_tables(export.lines, tables), layouts, csv_text.raw_fields
        )
        .selectExpr(
            *LOCATION_COLUMNS,
            "absent",
            "positions",
            f"inline(array(struct({raw_columns})))",
        )
        .selectExpr(*LOCATION_COLUMNS, "absent", "positions", *unquoted)
        .selectExpr(*LOCATION_COLUMNS, "absent", f"{evaluate_once(fields)} AS fields")
        .selectExpr(
            "*", *(_key_column_sql(tables, header) for header in KEY_HEADERS.values())
        )
    )


def typed_columns_sql(table: Table) -> list[str]:
    """Build SQL for the typed output columns of a valid record, excluding any surrogate id."""

    def build_value_sql(field: Field) -> str:
        if field.name in SPLIT_VALUE_COLUMNS:
            return _split_value_sql(table)[field.name]
        text = _field_text_sql(table, get_header_name(field))
        if field.type == TEXT:
            return csv_text.trim_excess_padding(text, field.limit)
        return csv_text.cast_text(text, field.type)

    return [
        f"{build_value_sql(field)} AS {field.name}"
        for field in table.fields
        if field.type != SERIAL
    ]


def _field_index(table: Table, header: str) -> int:
    """Return a column's index in `fields`, or -1 (read as null) if the table has no such column."""
    column_names = [column.name for column in get_required_columns(table)]
    return column_names.index(header) if header in column_names else -1


def _field_text_sql(table: Table, header: str) -> str:
    return f"get(fields, {_field_index(table, header)})"


def _key_column_sql(tables: Sequence[Table], header: str) -> str:
    indexes = ", ".join(
        f"'{table.file_name}', {_field_index(table, header)}" for table in tables
    )
    text = f"get(fields, map({indexes})[file_name])"
    return f"{csv_text.trim_excess_padding(text, ID_LENGTH)} AS {header}"


def _split_value_sql(table: Table) -> dict[str, str]:
    text = _field_text_sql(table, "VALUE")
    is_numeric = f"{_field_text_sql(table, 'TYPE')} = 'numeric'"
    parseable = csv_text.is_parseable(text, NUMBER)
    number = csv_text.cast_text(text, NUMBER)
    return {
        "value_numeric": f"IF({is_numeric} AND {parseable}, {number}, NULL)",
        "value_text": f"IF({is_numeric}, NULL, {text})",
    }
