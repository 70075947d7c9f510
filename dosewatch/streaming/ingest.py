"""Incremental ingestion of incoming files and the medication change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dosewatch.corrections.changes import (
    STATE_SCHEMA,
    build_initial_states,
    get_latest_states,
    rejected_changes,
    get_current_rows,
    get_latest_changes,
)
from dosewatch.functions.sql import constant_table
from dosewatch.ingest.constraints import record_violations_sql
from dosewatch.ingest.records import (
    LOCATION_COLUMNS,
    filter_by_tables,
    parse_records,
    typed_columns_sql,
)
from dosewatch.schema import OBSERVATIONS, SCHEMAS
from dosewatch.sources.export import Export, export_from_lines, read_csv_files
from dosewatch.sources.folder import Folder
from dosewatch.sources.patched import PatchedTable
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize, materialize_with_size
from dosewatch.streaming.runner import (
    UNLIMITED_FILE_AGE_OPTIONS,
    AVAILABLE_NOW,
    MicroBatchConfig,
    publish_batches,
    read_table_stream,
)

_READING_SCHEMA = "delivery_id bigint, line_no bigint, " + ", ".join(
    f"{field.name} {field.type}" for field in OBSERVATIONS.fields[1:]
)
_QUARANTINE_SCHEMA = (
    "delivery_id bigint, file_name string, line_no bigint, "
    "faults array<struct<column_name: string, fault: string>>, fields array<string>"
)
_FILE_LIST_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_FILES_PER_BATCH = 1_000


def load_observation_files(
    source: Folder, target: Releases, interval: str | None = None
) -> StreamingQuery:
    """Ingest each observations file that arrives in `source`, quarantining only invalid records.

    `source` contains either an `export_lines` table or numbered delivery folders of CSV files. Each
    file must arrive complete, since its header is needed to parse its lines.
    """
    if "export_lines" in source:
        # A size limit could split one file's lines across two batches.
        batch_config = MicroBatchConfig(max_bytes=None, interval=interval)
        lines = read_table_stream(source, "export_lines", target.root, batch_config)
        return publish_batches(
            filter_by_tables(lines, [OBSERVATIONS]), target, _load_lines, batch_config
        )

    def process_batch(files_df: DataFrame, release: Folder) -> None:
        if paths := [row.path for row in files_df.collect()]:
            _load_export(read_csv_files(source.spark, paths), release)
        else:
            _load_lines(
                constant_table(source.spark, [], SCHEMAS["export_lines"]), release
            )

    batch_config = MicroBatchConfig(max_files=_CSV_FILES_PER_BATCH, interval=interval)
    file_stream = (
        batch_config.reader(source.spark)
        .options(
            pathGlobFilter=OBSERVATIONS.file_name,
            recursiveFileLookup=True,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(source.path, "binaryFile", _FILE_LIST_SCHEMA)
    )
    return publish_batches(
        file_stream.filter("length > 0").select("path"),
        target,
        process_batch,
        batch_config,
    )


def loaded_observations(target: Releases) -> DataFrame:
    """Return all ingested readings with their delivery ID and line number."""
    return target.union("readings", _READING_SCHEMA)


def quarantined_observations(target: Releases) -> DataFrame:
    """Return all quarantined records with their source location, `faults` and parsed `fields`."""
    return target.union("quarantine", _QUARANTINE_SCHEMA)


def upsert_medication_changes(
    changes: DataFrame,
    medications: DataFrame,
    target: Releases,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a change stream into a copy of `medications` created on the first run.

    Each row tracks the change that produced it, and deleted rows are kept as tombstones, so an
    out-of-order change can neither overwrite a newer one nor restore a deleted row.
    """
    state_table = _medication_state_table(target)
    if not target.published():
        with target.draft(0) as release:
            state_table.create(build_initial_states(medications), release)

    def upsert_batch(batch_df: DataFrame, release: Folder) -> None:
        release.write("rejected_changes", rejected_changes(batch_df))
        latest_changes = materialize_with_size(get_latest_changes(batch_df))
        corrected_states = state_table.read().filter("change_id IS NOT NULL")
        matched_states = corrected_states.join(
            latest_changes.for_join().select("id"), "id", "left_semi"
        )
        state_table.update(
            latest_changes.rows,
            get_latest_states(matched_states.unionByName(latest_changes.rows)),
            release,
        )

    return publish_batches(changes, target, upsert_batch, batch_config)


def current_medications(target: Releases) -> DataFrame:
    """Return the medications table with all changes merged so far."""
    return get_current_rows(_medication_state_table(target).read())


def set_aside_changes(target: Releases) -> DataFrame:
    """Return the deduplicated rejected changes with their rejection `reason`."""
    schema = f"{SCHEMAS['medication_changes']}, reason string"
    return target.union("rejected_changes", schema, since=1).distinct()


def _medication_state_table(target: Releases) -> PatchedTable:
    return PatchedTable(target, STATE_SCHEMA, ["id"])


def _load_lines(lines: DataFrame, release: Folder) -> None:
    _load_export(export_from_lines(lines), release)


def _load_export(export: Export, release: Folder) -> None:
    records = parse_records(export, [OBSERVATIONS])
    checked_df = materialize(
        records.selectExpr("*", f"{record_violations_sql(OBSERVATIONS)} AS faults")
    )
    valid_df = checked_df.filter("size(faults) = 0")
    invalid_df = checked_df.filter("size(faults) > 0")
    typed_df = valid_df.selectExpr(
        "delivery_id", "line_no", *typed_columns_sql(OBSERVATIONS)
    )
    release.write("readings", typed_df)
    release.write(
        "quarantine", invalid_df.select(*LOCATION_COLUMNS, "faults", "fields")
    )
