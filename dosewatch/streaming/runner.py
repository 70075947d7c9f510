"""Streaming table reads and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from dosewatch.schema import SCHEMAS
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size limits and trigger interval.

    `max_files` takes precedence over `max_bytes`. Without an `interval` (e.g. "1 minute"), the
    stream processes all available data and stops; restarting it resumes from the checkpoint.
    """

    max_files: int | None = None
    max_bytes: int | None = 64 * 1024**3
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        if self.max_files:
            return spark.readStream.option("maxFilesPerTrigger", self.max_files)
        if self.max_bytes:
            return spark.readStream.option("maxBytesPerTrigger", self.max_bytes)
        return spark.readStream

    def start(self, writer: DataStreamWriter, target: Folder) -> StreamingQuery:
        """Start a query with its checkpoint under `target`, alongside its output."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = target.child("_checkpoint").path
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


AVAILABLE_NOW = MicroBatchConfig()

# By default, a file source ignores files over a week older than its newest, even if just delivered.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table_stream(
    source: Folder,
    name: str,
    target: Folder,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a table as a file stream, for a query that writes to `target`.

    Republishing a table rewrites all its rows to new files, which a resumed stream would ingest as
    duplicates. To prevent this, the target records which source release it consumes.
    """
    path = source.table_path(name)
    if name not in source:
        raise FileNotFoundError(f"There is no table {path}")
    parent_dir, _, basename = path.rpartition("/")
    release_name = parent_dir.removeprefix(source.path).strip("/") or "root"
    marker_dir = target.child("_follows").child(name)
    if not (tracked_releases := marker_dir.entries()):
        marker_dir.touch(release_name)
    elif tracked_releases != [release_name]:
        raise ValueError(
            f"{name} was replaced since {target.path} was begun. Use a new target."
        )
    # A file source rejects a plain path to a single file, but accepts a glob that matches one.
    glob_pattern = f"{parent_dir}/{{{basename}}}"
    return (
        batch_config.reader(source.spark)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .schema(SCHEMAS[name])
        .parquet(glob_pattern)
    )


def publish_batches(
    stream_df: DataFrame,
    target: Releases,
    write_batch: Callable[[DataFrame, Folder], object],
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch with `write_batch` and publish it as a release of `target`.

    Batch n becomes release n + 1, reserving release 0 for the initial load. Replays after a failure
    are idempotent: a published batch is skipped, and an unpublished one has left no visible output.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in target.published():
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with target.draft(batch_id + 1) as release:
            write_batch(batch_df, release)

    return batch_config.start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        target.root,
    )
