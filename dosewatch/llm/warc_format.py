"""Encode and read WARC 1.1 records in Zstandard files with an embedded dictionary.

A `.warc.zst` file starts with a skippable frame that holds the dictionary. Each record is stored in
a separate frame, so it can be fetched by offset and decompressed independently.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The magic number that the WARC Zstandard proposal reserves for the dictionary frame.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page: Mapping, date: str) -> bytes:
    """Encode a page (`page_id`, `url`, `payload`) as a WARC record.

    The record type is `revisit` if the page references an `original`, and `response` otherwise.
    """
    payload = page["payload"]
    original = page["original"]
    digest = compute_payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    return (
        _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the leading frame with the compressed dictionary, or empty bytes if there is none."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the embedded dictionary, if any, and leave the file positioned at its first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    data = file.read(size)
    is_compressed = data.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(data) if is_compressed else data
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and payload. Raise on corrupt input."""
    decompressor = zstandard.ZstdDecompressor(dict_data=read_dictionary(file))
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(
                f"The record {headers.get('warc-record-id')} is cut off or malformed."
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block


def _encode_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", _URI_PUNCTUATION)


def _record_id(page: Mapping, digest: str) -> str:
    """Return a deterministic record ID, so another task can recompute it for a revisit record."""
    name = f"{_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
