"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run all jobs concurrently so that small jobs can use cores left idle by large ones.

    Waits for every job to finish, then raises the first failure, if any, with the job's name.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    for name, future in futures.items():
        if error := future.exception():
            raise RuntimeError(f"The step '{name}' failed: {error}") from error
    return {name: future.result() for name, future in futures.items()}
