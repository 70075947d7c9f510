"""Materialization of intermediate tables in the cluster's shared storage.

A materialized table survives executor loss and gives Spark an accurate size for join planning.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from dosewatch.sources.folder import Folder, resolve_hadoop_path

# Maximum estimated in-memory (decoded) size at which a table may be broadcast.
BROADCAST_BYTES_SETTING = "spark.dosewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FILES_PER_TASK = 32

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_unique_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named folder under `spark.checkpoint.dir`."""
    return Folder(
        spark, f"{_get_checkpoint_dir(spark)}/dosewatch-{purpose}-{uuid.uuid4().hex}"
    )


def create_application_folder(spark: SparkSession) -> Folder:
    """Create a folder that outlives any `scratch_scope` and is deleted on application exit."""
    folder = create_unique_folder(spark, "scratch")
    file_system, path = resolve_hadoop_path(spark, folder.path)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to scratch storage to compute it once and truncate its lineage.

    The copy is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    return _create_scratch_folder(df.sparkSession).write("rows", df, partition_by)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    fits_broadcast: bool

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit, or unhinted for a shuffle join."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize `df` and estimate its in-memory size, regardless of on-disk compression.

    A table that exceeds the broadcast threshold on disk is only counted, which reads no columns. An
    `Observation` would avoid this pass, but in Spark 4.1 it breaks MLlib models in the session.
    """
    folder = _create_scratch_folder(df.sparkSession)
    materialized_df = folder.write("rows", df)
    file_system, path = resolve_hadoop_path(folder.spark, folder.path)
    content_summary = file_system.getContentSummary(path)
    if content_summary.getLength() > _get_broadcast_threshold(folder.spark):
        return SizedTable(
            materialized_df, materialized_df.count(), fits_broadcast=False
        )
    num_partitions = 1 + content_summary.getFileCount() // _FILES_PER_TASK
    return replace(
        estimate_size(materialized_df.coalesce(num_partitions)), rows=materialized_df
    )


def estimate_size(df: DataFrame) -> SizedTable:
    """Like `materialize_with_size` without the copy, for data read directly from a stored table."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)]
    )
    ((row_count, size_bytes),) = df.selectExpr(
        "count(*)", f"nvl(sum({row_size_sql}), 0)"
    ).collect()
    return SizedTable(
        df, row_count, size_bytes <= _get_broadcast_threshold(df.sparkSession)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    Use for steps that persist results elsewhere, so long-running streams do not accumulate copies.
    """
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            file_system, path = resolve_hadoop_path(folder.spark, folder.path)
            file_system.delete(path, True)


def _create_scratch_folder(spark: SparkSession) -> Folder:
    folders = _scoped_folders.get()
    if folders is None:
        return create_application_folder(spark)
    folders.append(folder := create_unique_folder(spark, "scratch"))
    return folder


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _field_size_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({column}), 0)"
    return f"8 + 4L * coalesce(octet_length(to_json({column})), 0)"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dosewatch-"))
    return sc.getCheckpointDir()
