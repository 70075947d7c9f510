"""Stream history and lookup tables, clustered so each micro-batch can skip irrelevant data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import literal
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import create_application_folder

_BUCKET = "int(pmod(xxhash64(patient_id), 65536)) AS bucket"
# Maximum number of bucket ranges in a scan predicate. Larger batches use wider ranges.
_MAX_RANGES = 128
_SEGMENTS_PER_MERGE = 8
# Keep pages small, since Parquet skips whole pages using their min/max bucket statistics.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table of patient rows, stored as `name` in a stream's releases.

    Each batch adds one segment, sorted by patient hash and the `time` column. Every 8th batch
    compacts the last 8 into its segment, every 64th the last 64, and so on. A read therefore opens
    a logarithmic number of segments and scans only the pages containing the batch's patients.
    `compact` may drop superseded rows during compaction.
    """

    releases: Releases
    name: str
    schema: str
    time: str
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, rows: DataFrame, release: Folder) -> None:
        """Append `rows` as a segment in `release`, which must be the next release."""
        release_number = max(self.releases.published(), default=0) + 1
        if _count_segment_batches(release_number) > 1:
            existing_rows = self._segments(
                after=release_number - _count_segment_batches(release_number)
            ).drop("bucket")
            rows = self.compact(existing_rows.unionByName(rows))
        _write_sorted_by_patient(rows, self.time, release.table_path(self.name))

    def near(self, batch_df: DataFrame, since: str | None = None) -> DataFrame:
        """Return a superset of the rows for the batch's patients, pruning most others.

        With `since`, rows are also pruned if their time is non-null and precedes the patient's
        earliest `since` value in the batch. A very late row therefore widens the scan only for its
        own patient's bucket range.
        """
        return _prune_pages_for_batch(self._segments(), self.time, batch_df, since)

    def _segments(self, after: int = 0) -> DataFrame:
        published, paths = self.releases.published(), []
        release_number = max(published, default=0)
        while release_number > after:
            paths.append(published[release_number].table_path(self.name))
            release_number -= _count_segment_batches(release_number)
        return self.releases.root.spark.read.schema(
            f"{self.schema}, bucket int"
        ).parquet(*paths)


class StaticTable:
    """Patient rows that are static while a stream runs, with the same `near` API as `HistoryTable`.

    The first batch scans the table directly, which is enough for a single-batch run. The second
    writes a copy sorted by patient and `time_column`, so it and all later batches read only the
    pages containing their patients.
    """

    def __init__(self, rows: DataFrame, time_column: str | None = None) -> None:
        self._rows, self._time = rows, time_column
        self._was_scanned = False
        self._sorted: DataFrame | None = None

    def near(self, batch_df: DataFrame, since: str | None = None) -> DataFrame:
        """Return a superset of the rows for the batch's patients that do not end before `since`."""
        if not self._was_scanned:
            self._was_scanned = True
            if since is None:
                return self._rows
            (min_time,) = batch_df.selectExpr(f"min({since})").first()
            return self._rows.filter(_not_before_sql(self._time, min_time))
        if self._sorted is None:
            path = create_application_folder(self._rows.sparkSession).table_path("rows")
            _write_sorted_by_patient(self._rows, self._time, path)
            self._sorted = self._rows.sparkSession.read.parquet(path)
        return _prune_pages_for_batch(self._sorted, self._time, batch_df, since)


def filter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `history_df` to the batch's keys. Small batches require no shuffle."""
    return lookup_join(history_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def _write_sorted_by_patient(
    rows: DataFrame, time_column: str | None, path: str
) -> None:
    sorted_df = rows.selectExpr("*", _BUCKET).orderBy(
        "bucket", time_column or "patient_id"
    )
    sorted_df.write.options(**_SMALL_PAGE_OPTIONS).parquet(path)


def _prune_pages_for_batch(
    rows: DataFrame, time_column: str | None, batch_df: DataFrame, since: str | None
) -> DataFrame:
    min_time_expr = F.expr(f"min({since or 0})")
    min_time_by_range, range_width = (
        dict(batch_df.groupBy(F.expr(_BUCKET)).agg(min_time_expr).collect()),
        1,
    )
    while len(min_time_by_range) > _MAX_RANGES:
        sorted_ranges = sorted(
            min_time_by_range.items(), key=lambda item: item[1], reverse=True
        )
        min_time_by_range, range_width = {
            index // 2: min_time for index, min_time in sorted_ranges
        }, 2 * range_width

    def build_range_predicate(index: int, min_time: object) -> str:
        bucket_predicate = (
            f"bucket >= {index * range_width} AND bucket < {(index + 1) * range_width}"
        )
        return f"({bucket_predicate} AND {_not_before_sql(time_column, min_time) if since else 'true'})"

    predicates = [
        "false",
        *map(build_range_predicate, min_time_by_range, min_time_by_range.values()),
    ]
    return rows.filter(" OR ".join(predicates)).drop("bucket")


def _not_before_sql(time_column: str, min_time: object) -> str:
    return f"({time_column} IS NULL OR {time_column} >= {literal(min_time)})"


def _count_segment_batches(release_number: int) -> int:
    """Return the number of batches in a release's segment, up to and including its own."""
    num_batches = 1
    while release_number % (num_batches * _SEGMENTS_PER_MERGE) == 0:
        num_batches *= _SEGMENTS_PER_MERGE
    return num_batches
