"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from dosewatch.functions.sql import constant_table
from dosewatch.plans.catalog import discover_jobs
from dosewatch.plans.locations import open_tables
from dosewatch.schema import TABLES
from dosewatch.session import build_session, tune_shuffle_partitions
from dosewatch.sources.database import Database, write_tables

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run one job from `offered` (the catalog by default) and show or write its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job, output, file_format, num_rows = map(
        options.pop, ("job", "output", "format", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dosewatch").setLevel(logging.INFO)
    spark = build_session()
    source = open_tables(spark, options["data_dir"])
    if not source.exists():
        raise SystemExit(f"There is no folder {source.path}")
    # Skip streaming jobs: their state keeps its initial partition count however much data arrives.
    if "state_partitions" not in options:
        tune_shuffle_partitions(
            spark, sum(map(source.size, source.table_names())) or source.size()
        )
    result = job(spark, **options)
    if output is None:
        result.show(num_rows, truncate=60)
    elif file_format == "csv":
        result.write.csv(output, header=True, escape='"')
    else:
        result.write.format(file_format).save(output)


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dosewatch", description="Medication-safety analytics."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    offered = offered or {
        **discover_jobs(),
        "sql": run_sql,
        "to_database": copy_to_database,
    }
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="a folder of input tables, or the target of a load"
        )
        _add_job_options(command, job)
        command.add_argument("--output", help="write the result to this new folder")
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        command.add_argument(
            "--rows", type=int, default=30, help="rows to show without --output"
        )
    return parser


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the folder's tables registered as views."""
    open_tables(spark, data_dir).register_views()
    return spark.sql(statement)


def copy_to_database(
    spark: SparkSession, data_dir: str, replace: bool = True
) -> DataFrame:
    """Copy all seven tables to the database at DOSEWATCH_JDBC_URL in a single transaction."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit(
            "Set DOSEWATCH_JDBC_URL, and DOSEWATCH_JDBC_USER and _PASSWORD if needed."
        )
    source = open_tables(spark, data_dir)
    row_counts = write_tables(
        {name: source[name] for name in TABLES}, database, replace
    )
    summary = (
        {"table_name": name, "rows_written": count}
        for name, count in row_counts.items()
    )
    return constant_table(spark, summary, "table_name string, rows_written bigint")


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument for each parameter after `spark` and `data_dir` with a parsable type."""
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is inspect.Parameter.empty:
            command.add_argument(name, type=_PARSERS[arg_type])
        elif arg_type is bool:
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif arg_type in _PARSERS:
            help_text = None if default is None else f"default: {default}"
            nargs = "+" if get_origin(hints[name]) is tuple else None
            command.add_argument(
                flag,
                type=_PARSERS[arg_type],
                nargs=nargs,
                default=default,
                help=help_text,
            )
