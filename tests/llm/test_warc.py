"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import random

import pytest
import zstandard

from dosewatch.llm.warc import resolve_payload_metadata, read_archives, write_archives
from dosewatch.llm.warc_format import page_record, read_dictionary, read_records
from tests.llm.corpus import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def build_expected_record(
    page_id: int | None, html: str | None, refers_to: int | None
) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_edge_case_pages_round_trip_and_duplicates_refer_to_highest_id(
    spark, tmp_path, either_join
):
    special_text = "é🙂\r\n\r\nWARC/1.1\r\n\x00"
    long_text = generate_text(random.Random(0), 900_000)
    pages = [
        (1, "http://example.org/a b\r\nWARC-Type: x", special_text, 5),
        (5, "http://example.org/é", special_text, None),
        (None, "", special_text, 5),
        (2, None, None, 3),
        (3, None, "", None),
        (4, "http://example.org/", long_text, None),
        (6, "http://example.org/twice", "same", None),
        (6, "http://example.org/twice", "same", None),
        (-6, "http://example.org/twice", "same", 6),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, pages), "payload", "original", "content"
    )
    output_dir = str(tmp_path / "my archives é")
    write_archives(pages_df, output_dir)
    records_df = read_archives(spark, output_dir)
    actual = sorted(map(tuple, resolve_payload_metadata(records_df).collect()), key=str)
    assert actual == sorted(
        (build_expected_record(n, html, refers_to) for n, _, html, refers_to in pages),
        key=str,
    )
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert [records_by_id[n].payload.decode() for n in (5, 4, 1)] == [
        special_text,
        long_text,
        "",
    ]
    assert records_by_id[1].url == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    assert records_by_id[2].url == "urn:page:2"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    actual = resolve_payload_metadata(
        read_archives(spark, str(tmp_path / "out"))
    ).collect()
    assert [row.refers_to for row in sorted(actual)] == [None, None, 4, None]


def test_embedded_dictionary_supports_random_access_and_improves_compression(
    spark, tmp_path
):
    rng = random.Random(1)
    menu = "".join(
        f'<a href="/{word}">{word}</a>' for word in generate_text(rng, 60).split()
    )
    pages = [
        (n, f"http://example.org/{n}", f"{menu}<p>{generate_text(rng, 30)}</p>")
        for n in range(400)
    ]
    index = write_archives(
        table(spark, PAGES_SCHEMA, pages), str(tmp_path / "out")
    ).collect()
    assert len(index) == len(pages)
    for page_id, file_name, offset, length in index[::37]:
        content = (tmp_path / "out" / file_name).read_bytes()
        assert content.startswith(bytes.fromhex("5d2a4d18"))
        dictionary = read_dictionary(io.BytesIO(content))
        frame = content[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.endswith(pages[page_id][2].encode() + b"\r\n\r\n")
        assert length < len(zstandard.compress(record, 6)) / 2


def test_truncated_record_raises():
    page = {"page_id": 1, "url": "u", "payload": b"text", "original": None}
    record = page_record(page, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(zstandard.compress(record[:-6]))))


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    empty_df = table(spark, PAGES_SCHEMA, [])
    output_dir = str(tmp_path / "out")
    assert write_archives(empty_df, output_dir).isEmpty()
    assert resolve_payload_metadata(read_archives(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(empty_df, output_dir)
