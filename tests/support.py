"""Shared test helpers."""

from __future__ import annotations

import io
import json
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dosewatch.operators.skew import SLICE_ROWS_SETTING
from dosewatch.plans.catalog import load_sql_definition
from dosewatch.schema import SCHEMAS
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import BROADCAST_BYTES_SETTING

# Treats every input as too large to broadcast and any group of a dozen rows as skewed.
LARGE_INPUT_CONF = {BROADCAST_BYTES_SETTING: "0", SLICE_ROWS_SETTING: "6"}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2020-01-01."""
    return datetime(2020, 1, 1) + timedelta(offset)


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Omitted columns are null."""
    columns = dict(column.split(" ") for column in schema.split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence | Mapping]]
) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append a Parquet part file to a table directory to simulate newly arrived data."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), table_dir / file_name)


def write_file(
    path: Path, *lines: str, ending: str = "\n", encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join(lines).encode(encoding))


def write_deliveries(output_dir: Path, export_lines: list[tuple]) -> None:
    """Write export lines to their delivery files, filling missing line numbers with blank lines."""
    lines_by_path = defaultdict(dict)
    for delivery_id, file_name, line_no, text in export_lines:
        lines_by_path[output_dir / f"delivery {delivery_id}" / file_name][
            line_no
        ] = text
    for path, lines in lines_by_path.items():
        write_file(path, *(lines.get(n, "") for n in range(1, max(lines) + 1)))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's full column and filter lists."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table written in the block, including intermediate ones."""
    plans, original_write = [], Folder.write

    def explain_and_write(
        folder: Folder, name: str, df: DataFrame, *options
    ) -> DataFrame:
        plans.append(physical_plan(df))
        return original_write(folder, name, df, *options)

    with patch.object(Folder, "write", explain_and_write):
        yield plans


def measure_rows_read_by_tasks(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[tuple[int, int]]:
    """Run `action` and return each task's input and shuffle-read row counts from the event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    settings = context.getConf()
    for option in ("compress", "rolling.enabled"):
        settings.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), settings
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [
        (
            metrics["Input Metrics"]["Records Read"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query `data_dir` with DuckDB and return (columns, rows). Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for name in {
            *SCHEMAS,
            *(path.stem for path in Path(data_dir).glob("*.parquet")),
        }:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
            else:
                connection.register(name, make_arrow_table(SCHEMAS[name], []))
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Doubles get a tolerance because summation order varies."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"{actual_row} instead of {expected_row} ({len(actual_rows)}/{len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql_definition(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that `result_df` has the same columns and rows as the job's SQL definition."""
    columns, rows = run_duckdb_query(data_dir, load_sql_definition(job_name))
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
