"""Read CSV exports as numbered lines: delivery_id, file_name, line_no, line_text.

Spark's CSV reader applies one header to all files and does not track source lines. Column order
varies between exports and errors must be reported with a line number, so files are read as text.
Raw lines contain PII (names and identity numbers) and are never written to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.functions.csv_text import split_line
from dosewatch.functions.sql import exprs, literal, literals, evaluate_once
from dosewatch.sources.export_columns import LOADED_HEADERS
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import materialize_with_size

FILE_KEYS = ["delivery_id", "file_name"]
# A record spanning more lines than this is assumed to have an unclosed quote.
MAX_RECORD_LINES = 100_000

# Matches the trailing digits of a file's parent folder name, as in `17/` or `delivery_17/`.
_DELIVERY_NUMBER_PATTERN = r"(\d+)/[^/]*$"
_BLOCK_KEYS = ["path", "block", "block_length", "task"]
_LINE_KEYS = [*FILE_KEYS, "line_no"]
_QUOTES_IN_LINE = """octet_length(line_text) - octet_length(replace(line_text, '"'))"""
_UNCLOSED_QUOTE_MESSAGE = "A quote is never closed in delivery %s, %s, line %s"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class Export:
    """An export's numbered `lines` and its `files` metadata, readable without the line text.

    Each file's `header` is an array that names at least the loaded columns, or null if line 1 is
    missing.
    """

    lines: DataFrame
    files: DataFrame


def read_export(
    source: Folder, file_names: Sequence[str] = (), multiline: bool = False
) -> Export:
    """Read an export from `source`, optionally restricted to `file_names`.

    `source` may contain an `export_lines` table, top-level CSV files (treated as delivery 1), or
    one subfolder of CSV files per delivery, with a name ending in the delivery number. It may also
    be a single CSV file. With `multiline`, quoted fields in CSV files may contain line breaks.
    """
    if "export_lines" in source:
        file_filter = f"file_name IN ({literals(file_names)})" if file_names else "true"
        return export_from_lines(source["export_lines"].filter(file_filter))
    if source.path.endswith(".csv"):
        csv_paths = [source.path]
    else:
        csv_paths = [
            source.child(name).path
            for name in source.entries()
            if name.endswith(".csv")
        ]
    delivery_id = 1 if csv_paths else None
    return read_csv_files(
        source.spark, csv_paths or [source.path], delivery_id, file_names, multiline
    )


def export_from_lines(lines: DataFrame) -> Export:
    """Build an Export from a DataFrame of numbered lines."""
    files = (
        lines.select(*FILE_KEYS)
        .distinct()
        .join(parse_headers(lines), FILE_KEYS, "left")
    )
    # Parsing costs far more than scanning, so repartition if the scan would leave cores idle.
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() <= cores:
        lines = lines.repartition(cores, *FILE_KEYS, F.expr("line_no div 2000"))
    return Export(lines, files)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse line 1 of each file, if present, into a `header` array of all its column names."""
    header_expr = evaluate_once(split_line("line_text"))
    return lines.filter("line_no = 1").selectExpr(
        *FILE_KEYS, f"{header_expr} AS header"
    )


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    delivery_id: int | None = None,
    file_names: Sequence[str] = (),
    multiline: bool = False,
) -> Export:
    """Read the CSV files under `paths` and assign line numbers.

    Large files are split into blocks and read by multiple tasks. A first pass collects each block's
    size and each file's header. This small lookup table converts task-local row ids to line numbers
    without a sort. A multiline record gets the number of its first line.
    """
    raw_lines = _scan(spark, paths, file_names, multiline)
    folder_number = (
        f"regexp_extract(url_decode(path), {literal(_DELIVERY_NUMBER_PATTERN)}, 1)"
    )
    delivery_expr = (
        f"try_cast({folder_number if delivery_id is None else delivery_id} AS bigint)"
    )
    blocks = materialize_with_size(
        _compute_block_metadata(raw_lines).selectExpr(
            "*", f"{delivery_expr} AS delivery_id"
        )
    )
    if not blocks.count:
        # Empty input is far more likely a wrong path than an intent to truncate the tables.
        raise FileNotFoundError(
            f"There are no CSV lines to read under {', '.join(paths)}"
        )
    _check_delivery_numbers(blocks.rows)
    file_changed_error = (
        "concat(path, ', or the size of its blocks, changed while it was being read.')"
    )
    lines = raw_lines.join(blocks.for_join().drop("file_name"), _BLOCK_KEYS, "left")
    lines = lines.selectExpr(
        "*", f"serial + nvl(shift, raise_error({file_changed_error})) AS line_no"
    )
    if multiline:
        lines = _join_quoted_lines(lines, as_read=blocks.fits_broadcast)
    return Export(
        lines.select(*_LINE_KEYS, "line_text"),
        blocks.rows.filter("block = 0").select(*FILE_KEYS, "header"),
    )


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    file_names: Sequence[str],
    multiline: bool,
) -> DataFrame:
    # Both passes must use the same file splits, even if executors are added or removed in between.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    raw_lines = spark.read.text(
        list(paths),
        lineSep="\n" if multiline else None,
        pathGlobFilter=f"{{{','.join(file_names)}}}" if file_names else "*.csv",
        recursiveFileLookup=True,
    )
    quote_count = _QUOTES_IN_LINE if multiline else "0"
    return raw_lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_length",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    ).selectExpr("*", f"IF(({quote_count}) % 2 = 1, serial, NULL) AS odd_serial")


def _compute_block_metadata(raw_lines: DataFrame) -> DataFrame:
    """Compute each block's line number offset and locate records that span block boundaries.

    Adding `shift` to `serial` gives the line number. Lines up to `head_end` continue the record
    that started at line `head_record` in an earlier block. The record starting at line
    `tail_record` is still open at the end of the block. Only a line with an odd number of quotes
    opens or closes a multiline record.
    """
    block_window = "PARTITION BY path ORDER BY block"
    preceding_window = (
        f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # If the header is missing, the first line is a data record, so keep only known column names.
    mask_unknown_names = f"name -> IF(name IN ({literals(LOADED_HEADERS)}), name, NULL)"
    block_stats = raw_lines.groupBy(*_BLOCK_KEYS, "file_name").agg(
        *exprs(
            "min(serial) AS first_serial",
            "count(*) AS lines",
            "count(odd_serial) AS odd_lines",
            "min(odd_serial) AS first_odd",
            "max(odd_serial) AS last_odd",
            r"trim(TRAILING '\r' FROM min_by(line_text, serial)) AS first_line",
        )
    )
    with_offsets = block_stats.selectExpr(
        "*",
        f"sum(lines) OVER ({block_window}) - lines + 1 - first_serial AS shift",
        f"sum(odd_lines) OVER ({preceding_window}) % 2 = 1 AS starts_quoted",
        f"sum(odd_lines) OVER ({block_window}) % 2 = 1 AS ends_quoted",
    )
    return with_offsets.selectExpr(
        *_BLOCK_KEYS,
        "file_name",
        "shift",
        f"max(last_odd + shift) OVER ({preceding_window}) AS head_record",
        "IF(starts_quoted, nvl(first_odd, first_serial + lines - 1) + shift, NULL) AS head_end",
        "IF(ends_quoted, last_odd + shift, NULL) AS tail_record",
        f"IF(block = 0, transform({split_line('first_line')}, {mask_unknown_names}), NULL) AS header",
    )


def _join_quoted_lines(lines: DataFrame, as_read: bool) -> DataFrame:
    """Merge multiline records by appending each line that starts inside quotes to the previous one.

    A line starts inside quotes if an odd number of quotes precede it. If `as_read` is true, the
    lines are still in read order, so only records that span block boundaries are shuffled.
    """
    lines = lines.selectExpr(
        "*",
        "CASE WHEN line_no <= head_end THEN head_record"
        " WHEN line_no >= tail_record THEN tail_record END AS edge_record",
    )
    interior_lines = lines.filter("edge_record IS NULL")
    boundary_lines = lines.filter("edge_record IS NOT NULL")
    if not as_read:
        interior_lines = interior_lines.repartition(
            *FILE_KEYS, "block"
        ).sortWithinPartitions(*FILE_KEYS, "line_no")
    records = _join_within_blocks(interior_lines).unionByName(
        _join_across_blocks(boundary_lines)
    )
    # Check the suffix first: trim decodes the whole string even if there is nothing to remove.
    trim_expr = (
        r"IF(endswith(line_text, '\r'), trim(TRAILING '\r' FROM line_text), line_text)"
    )
    return records.withColumn("line_text", F.expr(trim_expr))


def _join_within_blocks(lines: DataFrame) -> DataFrame:
    """Merge lines into records. Each partition must contain complete records in line order."""

    # Nested so that it is pickled by value, as executors may not have this package installed.
    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            line_texts = table["line_text"].combine_chunks()
            cumulative_quotes = pc.count_substring(line_texts, '"').to_numpy().cumsum()
            offsets = np.append(0, np.flatnonzero(cumulative_quotes % 2 == 0) + 1)
            oversized_offsets = offsets[
                np.diff(offsets, append=len(table)) > MAX_RECORD_LINES
            ]
            if len(oversized_offsets):
                raise ValueError(
                    _UNCLOSED_QUOTE_MESSAGE
                    % tuple(table[name][oversized_offsets[0]] for name in _LINE_KEYS)
                )
            record_lines = pa.LargeListArray.from_arrays(offsets, line_texts)
            record_texts = pc.binary_join(
                record_lines, pa.scalar("\n", line_texts.type)
            )
            records = (
                table.select(_LINE_KEYS)
                .take(offsets[:-1])
                .append_column("line_text", record_texts)
            )
            yield from records.to_batches()
            pending_batches = table.slice(offsets[-1]).to_batches()

    lines = lines.select(*_LINE_KEYS, "line_text")
    return lines.mapInArrow(merge_lines, lines.schema)


def _join_across_blocks(lines: DataFrame) -> DataFrame:
    """Merge records that span blocks, grouping by `edge_record` (the record's first line number)."""
    unclosed_quote_error = f"raise_error(printf({literal(_UNCLOSED_QUOTE_MESSAGE)}, delivery_id, file_name, edge_record))"
    text_expr = f"IF(line_no - edge_record < {MAX_RECORD_LINES}, line_text, {unclosed_quote_error}) AS text"
    record_expr = rf"array_join(sort_array(collect_list(struct(line_no, {text_expr}))).text, '\n')"
    return (
        lines.groupBy(*FILE_KEYS, "edge_record")
        .agg(F.expr(record_expr))
        .toDF(*_LINE_KEYS, "line_text")
    )


def _check_delivery_numbers(blocks: DataFrame) -> None:
    invalid_file = (
        blocks.groupBy("delivery_id", "file_name")
        .agg(*exprs("min(path) AS path", "max(path) AS other_path"))
        .filter("delivery_id IS NULL OR path != other_path")
        .first()
    )
    if invalid_file:
        raise ValueError(
            f"The folder of {invalid_file.path} needs a delivery number of its own."
        )
