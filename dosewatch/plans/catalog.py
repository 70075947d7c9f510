"""Job discovery and the reference SQL that defines expected job results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from dosewatch.plans import (
    acute_care,
    drug_safety,
    end_to_end,
    loading,
    modelling,
    patients,
    profiling,
    streams,
    treatment,
    updates,
    validation,
)

JOB_MODULES = (
    end_to_end,
    loading,
    validation,
    profiling,
    treatment,
    acute_care,
    drug_safety,
    patients,
    updates,
    streams,
    modelling,
)

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_jobs() -> list[str]:
    """List the jobs that produce exact results and therefore have a SQL definition."""
    return [name for name in discover_jobs() if (_SQL_DIR / f"{name}.sql").is_file()]


def load_sql_definition(job_name: str) -> str:
    """Build the DuckDB query for a job's expected result, over views of the input tables.

    The definitions favour readability over speed, and tests compare each job with its definition.
    A `-- uses: a, b` line includes other definitions, or queries in `sql/shared`, as CTEs.
    """
    queries: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        file = _SQL_DIR / f"{query_name}.sql"
        sql = (file if file.is_file() else _SQL_DIR / "shared" / file.name).read_text(
            "utf-8"
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        queries.setdefault(query_name, sql)

    load_with_dependencies(job_name)
    main_query = queries.pop(job_name)
    if not queries:
        return main_query
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"
