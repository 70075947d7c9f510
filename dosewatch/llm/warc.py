"""Write and read web pages as dictionary-compressed WARC files.

Records are compressed individually to allow random access. A dictionary trained on a sample of the
records recovers the compression lost on shared content: headers, markup and boilerplate. Executors
write and read the files directly, on any file system that both Spark and pyarrow can access.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosewatch.llm.arrays import offsets
from dosewatch.llm.tables import sample_by_hash, with_group_aggregates
from dosewatch.llm.warc_format import (
    build_dictionary_frame,
    page_record,
    compute_payload_digest,
    read_records,
)
from dosewatch.sources.folder import Folder, resolve_hadoop_path
from dosewatch.sources.scratch import materialize

log = logging.getLogger(__name__)

SUFFIX = ".warc.zst"

_INDEX = "page_id long, file string, offset long, length long"
_RECORDS = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload binary"
)
# Larger records gain little from a dictionary and would dominate its training sample.
_MAX_SAMPLE_RECORD_BYTES = 32 * 1024
_BATCH_ROWS = 256
_BATCH_BYTES = 4 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    dictionary_bytes: int = 110 * 1024,
    sample_size: int = 2000,
    level: int = 6,
) -> DataFrame:
    """Write a record for each row of (`page_id`, `url`, `html`) into the new folder `target`.

    The payload is the UTF-8 encoded html. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id is a response and the others are revisits of it. The dictionary is
    trained on up to `sample_size` records, and omitted if there are too few. Each task writes one
    file and moves it to its final name only once complete, so retries are safe.
    Returns the index (`page_id`, `file`, `offset`, `length`), which is also stored in `target`.

    Null html is treated as empty, and pages are never truncated. URLs are percent-encoded; a null
    or empty URL becomes `urn:page:<id>`. A null id sorts lowest, and ties go to the greater URL.
    Duplicate rows produce duplicate records. Other columns are ignored; empty input writes no archives.
    """
    folder = Folder(pages.sparkSession, target)
    if folder.exists():
        raise FileExistsError(f"{target} exists already.")
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    dictionary = _train_dictionary(pages, timestamp, dictionary_bytes, sample_size)
    file_system, path = resolve_hadoop_path(folder.spark, target)
    file_system.mkdirs(path)
    location = file_system.makeQualified(path).toUri().toString()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        return _write_file(
            batches, f"{location}/{file_name}", dictionary, level, timestamp
        )

    # Sort deterministically so that every task attempt writes the same bytes.
    records = _with_revisit_targets(pages, min_revisit_bytes).sortWithinPartitions(
        *pages.columns
    )
    return folder.write("index", records.mapInArrow(write_partition, _INDEX))


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Read a folder's `.warc.zst` files into one row per record, streaming each file in one task.

    The `payload_digest` of a response is recomputed from its payload and encoded in base32.
    """
    files = spark.read.load(source, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for location in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            for row in _read_file(location):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("_metadata.file_path").mapInArrow(read_partition, _RECORDS)


def resolve_payload_metadata(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per record.

    A revisit takes its size and digest from the response it references, and `refers_to` is that
    response's page id. All three are null if the response is missing from `records`.
    """
    metadata = materialize(
        records.selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "nvl(refers_to_record, record_id) AS response",
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = metadata.where("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "response", "pmod(xxhash64(page_id), 1024) AS salt"
    )
    # Look up each response once per salt, so that one with many revisits does not skew the join.
    lookup = (
        revisits.select("response", "salt")
        .distinct()
        .join(originals, "response")
        .distinct()
    )
    resolved = revisits.join(lookup, ["response", "salt"], "left").drop("salt")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column with the (`page_id`, `url`) that each revisit refers to."""
    hashed = pages.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    aggregates = {
        "latest": ("max", "(page_id, url)"),
        "pages": ("sum", "1"),
        "bytes": ("max", "length(payload)"),
    }
    having = f"pages > 1 AND bytes >= {min_bytes}"
    matched = with_group_aggregates(
        hashed, ["content"], "page_id", aggregates, having, "left"
    )
    return matched.selectExpr(
        *pages.columns, "nullif(latest, (page_id, url)) AS original"
    )


def _train_dictionary(
    pages: DataFrame, date: str, size: int, sample_size: int
) -> bytes:
    small_pages = pages.where(f"length(payload) <= {_MAX_SAMPLE_RECORD_BYTES}")
    sample = (
        sample_by_hash(small_pages, sample_size, "page_id, url", seed=0)
        .toArrow()
        .to_pylist()
    )
    records = sorted(page_record(page | {"original": None}, date) for page in sample)
    size = min(size, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError as error:
        log.warning(
            "Writing without a dictionary, from %d records: %s", len(records), error
        )
        return b""


def _write_file(
    batches: Iterable[pa.RecordBatch],
    location: str,
    dictionary: bytes,
    level: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    """Write the pages, if any, to one archive file and yield their index entries."""
    chunks = (
        chunk
        for b in batches
        for chunk in pa.Table.from_batches([b]).to_batches(_BATCH_ROWS)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, path = _locate(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        offset = file.write(build_dictionary_frame(dictionary))
        for chunk in chain([first_chunk], chunks):
            frames = [
                compressor.compress(page_record(page, date))
                for page in chunk.to_pylist()
            ]
            lengths = list(map(len, frames))
            entries = {
                "page_id": chunk["page_id"],
                "file": [path.rpartition("/")[2]] * len(chunk),
                "offset": offset + offsets(lengths)[:-1],
                "length": lengths,
            }
            offset += file.write(b"".join(frames))
            yield pa.record_batch(entries)
    file_system.move(temp_path, path)


def _read_file(location: str) -> Iterator[dict]:
    file_system, path = _locate(location)
    with file_system.open_input_file(path) as file:
        for headers, payload in read_records(file):
            record_type, header_digest = headers.get("warc-type"), headers.get(
                "warc-payload-digest", ""
            )
            digest = (
                compute_payload_digest(payload)
                if record_type == "response"
                else header_digest.partition(":")[2]
            )
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "payload_digest": digest or None,
                "refers_to_record": headers.get("warc-refers-to"),
                "payload": payload,
            }


def _locate(uri: str) -> tuple[FileSystem, str]:
    # Hadoop leaves non-ASCII characters unescaped, which pyarrow rejects.
    return FileSystem.from_uri(quote(uri, safe="%/:@"))
