"""Column profiling for exploring data before defining schemas or validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.csv_text import null_if_marker
from dosewatch.functions.sql import aggregate_to_rows, constant_table, exprs, percent
from dosewatch.ingest.records import split_records
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.operators.sketches import approx_distinct_per_column
from dosewatch.schema import TABLES, TEXT
from dosewatch.sources.export import FILE_KEYS, parse_headers
from dosewatch.sources.folder import TableSource
from dosewatch.sources.scratch import materialize, materialize_with_size

ColumnsByTable = Mapping[str, Sequence[str]]

ALL_COLUMNS = {name: table.columns for name, table in TABLES.items()}
TEXT_COLUMNS = {
    name: [field.name for field in table.fields if field.type == TEXT]
    for name, table in TABLES.items()
}
CATEGORICAL_COLUMNS = {
    "patients": ("marital", "race", "ethnicity", "gender"),
    "encounters": ("encounterclass",),
    "conditions": ("description",),
    "observations": ("category", "units"),
    "allergies": ("type", "category", "severity1", "severity2"),
}

_COLUMN_KEYS = ["table_name", "column_name"]


def null_counts(
    tables: TableSource, columns: ColumnsByTable = ALL_COLUMNS
) -> DataFrame:
    """Return the count and percentage of nulls in each column."""
    counts = _aggregate_columns(
        tables,
        columns,
        lambda c: f"count(*) AS row_count, count(*) - count({c}) AS null_count",
    )
    return counts.selectExpr(
        "*", f"{percent('null_count', 'row_count')} AS null_percent"
    )


def max_lengths(
    tables: TableSource, columns: ColumnsByTable = TEXT_COLUMNS
) -> DataFrame:
    """Return each column's maximum string length in characters, or null if it has no values."""
    return _aggregate_columns(
        tables, columns, lambda column: f"max(length({column})) AS max_length"
    )


def cardinality(
    tables: TableSource, columns: ColumnsByTable = TEXT_COLUMNS
) -> DataFrame:
    """Return the exact distinct count of each column and whether the column is constant."""
    distinct_values = _unpivot_columns(tables, columns).distinct()
    # Add a placeholder row per column so that columns of empty tables still appear in the result.
    placeholders = constant_table(
        distinct_values.sparkSession,
        (
            dict(zip(_COLUMN_KEYS, (table, name)))
            for table, names in columns.items()
            for name in names
        ),
        "table_name string, column_name string",
    )
    agg_exprs = (
        "count(value) AS distinct_count",
        "count(value) = 1 AND count(*) = 2 AS is_constant",
    )
    return (
        union_all([distinct_values, placeholders])
        .groupBy(*_COLUMN_KEYS)
        .agg(*exprs(*agg_exprs))
    )


def approx_cardinality(
    tables: TableSource, columns: ColumnsByTable = ALL_COLUMNS
) -> DataFrame:
    """Estimate each column's distinct count in a single pass that shuffles only sketches."""
    return approx_distinct_per_column(
        {table: tables[table].selectExpr(*names) for table, names in columns.items()}
    )


def value_counts(
    tables: TableSource, columns: ColumnsByTable = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the count, share and rank of each value per column, most frequent first.

    Ranks are computed per distinct count, not per value. A column of n rows has at most
    sqrt(2n) distinct counts, so the window stays small even for free text.
    """
    counts = materialize(
        _unpivot_columns(tables, columns)
        .filter("value IS NOT NULL")
        .groupBy(*_COLUMN_KEYS, "value")
        .agg(F.expr("count(*) AS row_count"))
    )
    column_window = f"PARTITION BY {', '.join(_COLUMN_KEYS)}"
    num_more_frequent = (
        f"sum(tied) OVER ({column_window} ORDER BY row_count DESC) - tied"
    )
    ranks = (
        counts.groupBy(*_COLUMN_KEYS, "row_count")
        .agg(F.expr("count(*) AS tied"))
        .selectExpr(
            *_COLUMN_KEYS,
            "row_count",
            f"row_count / sum(row_count * tied) OVER ({column_window}) AS share",
            f"int(1 + {num_more_frequent}) AS frequency_rank",
        )
    )
    ranked = lookup_join(counts, ranks, [*_COLUMN_KEYS, "row_count"])
    result = ranked.select(
        *_COLUMN_KEYS, "value", "row_count", "share", "frequency_rank"
    )
    return result.orderBy(*_COLUMN_KEYS, "frequency_rank", "value")


def count_duplicate_keys(tables: TableSource) -> DataFrame:
    """Count duplicate natural keys, and those with conflicting rows, per table without source ids.

    Counting uses only the key columns. Full rows are shuffled for comparison only when their key
    is duplicated.
    """

    def count_table_duplicates(table_name: str) -> DataFrame:
        table = TABLES[table_name]
        key_columns = ["patient_id", "encounter_id", "code", table.event_time]
        # Wrap the key in a struct for null-safe equality.
        key_expr = f"struct({', '.join(key_columns)}) AS key"
        df = tables[table_name].selectExpr(
            key_expr, *(c for c in table.columns if c not in key_columns)
        )
        duplicate_keys = materialize_with_size(
            df.groupBy("key").count().filter("count > 1")
        )
        variants = (
            lookup_join(df, duplicate_keys, ["key"], "left_semi").drop("id").distinct()
        )
        partial_counts = [
            df.selectExpr("count(*) AS rows"),
            duplicate_keys.rows.selectExpr(
                "count(*) AS repeated", "sum(count - 1) AS surplus"
            ),
            variants.groupBy("key")
            .count()
            .selectExpr("count_if(count > 1) AS conflicting"),
        ]
        return union_all(partial_counts).selectExpr(
            f"'{table_name}' AS table_name",
            "sum(rows) AS row_count",
            "sum(rows) - zeroifnull(sum(surplus)) AS distinct_keys",
            "sum(repeated) AS repeated_keys",
            "zeroifnull(sum(surplus)) AS duplicate_rows",
            "sum(conflicting) AS conflicting_keys",
        )

    return union_all(
        count_table_duplicates(name) for name, table in TABLES.items() if table.numbered
    )


def profile_export_columns(lines: DataFrame) -> DataFrame:
    """Profile nulls, lengths and distinct counts for every raw file column, loaded or not.

    Field values are never returned because raw files contain PII (names and identity numbers).
    """
    column_struct = (
        "struct(name AS column_name, int(array_position(header, name)) AS position)"
    )
    columns_expr = (
        f"transform(array_distinct(header), name -> {column_struct}) AS columns"
    )
    layouts = materialize_with_size(
        parse_headers(lines).selectExpr(*FILE_KEYS, columns_expr)
    )
    value_expr = null_if_marker("get(texts, position - 1)")
    fields = (
        split_records(lines, layouts)
        .selectExpr("file_name", "texts", "inline(columns)")
        .selectExpr(
            "file_name", "column_name", f"{value_expr} AS value", "1 AS records"
        )
    )
    # Add a placeholder row per column so that header-only files still appear in the result.
    placeholders = layouts.rows.selectExpr(
        "file_name", "explode(columns.column_name) AS column_name", "0 AS records"
    )
    return (
        union_all([fields, placeholders])
        .groupBy("file_name", "column_name", "value")
        .agg(F.expr("sum(records) AS occurrences"))
        .groupBy("file_name", "column_name")
        .agg(
            *exprs(
                "sum(occurrences) AS records",
                "sum(IF(value IS NULL, occurrences, 0)) AS null_count",
                "count(value) AS distinct_count",
                "max(length(value)) AS max_length",
            )
        )
        .selectExpr("*", "distinct_count = 1 AND null_count = 0 AS is_constant")
    )


def _aggregate_columns(
    tables: TableSource, columns: ColumnsByTable, build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per column with its `build_agg_sql` aggregates, scanning each table once."""
    return union_all(
        aggregate_to_rows(
            tables[table],
            (
                f"'{table}' AS table_name, '{c}' AS column_name, {build_agg_sql(c)}"
                for c in names
            ),
        )
        for table, names in columns.items()
    )


def _unpivot_columns(tables: TableSource, columns: ColumnsByTable) -> DataFrame:
    """Unpivot to one row per table, column and record, with `value` cast to string."""

    def unpivot_table(table_name: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', string({column})" for column in columns[table_name]
        )
        stack_expr = (
            f"stack({len(columns[table_name])}, {stack_args}) AS (column_name, value)"
        )
        return tables[table_name].selectExpr(
            f"'{table_name}' AS table_name", stack_expr
        )

    return union_all(map(unpivot_table, columns))
