"""Small helpers for the Arrow batches and numpy arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Arrays derived from text take some thirty times its size, so tasks work on this much at a time.
SLICE_BYTES = 2 * 1024 * 1024
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into slices of about `SLICE_BYTES` of their `text` column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        for start, stop in pairwise(run_bounds(ends // SLICE_BYTES)):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs between ASCII white space of all texts in a row, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    counts = np.diff(offsets(is_word)[parts.offsets.to_numpy()])
    return flat.filter(is_word).dictionary_encode(), counts


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row, and the offsets of the strings in them."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, starts, data = strings.buffers()
    bounds = np.frombuffer(starts, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `string_bytes`. Copies nothing."""
    starts = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, starts, pa.py_buffer(data))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ordered pairs of hashes."""
    mixed = first * _HASH_MULTIPLIERS[0]
    mixed += second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for each pair, all in a row."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The `offsets` of the runs of rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Each value's position, from 0, in its run of equal values."""
    bounds = run_bounds(values)
    return np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, and several times faster on values that are mostly distinct."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers, all of one length, as the rows of a matrix of doubles."""
    values = pc.list_flatten(lists).to_numpy().astype(np.float64)
    return values.reshape(len(lists), -1 if len(lists) else 0)
