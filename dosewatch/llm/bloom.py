"""Detect candidate duplicate hashes with a pair of Bloom filters.

Each hash sets a few bits of one 64-bit word in the seen filter. If they were all already set, it is
added to the duplicate filter, so there are no false negatives.

The filters are partitioned into segments, each built by a single task. The seen filter grows with
the input and stays on the executors. The duplicate filter is folded down to the size needed for
just the duplicates before it is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosewatch.llm.arrays import offsets, rank_in_run, run_bounds
from dosewatch.llm.tiles import repartition_and_sort

# These settings give a false positive rate of about 2% at full capacity.
BITS_PER_ITEM = 10
_BITS_PER_HASH = 4

# A task holds two filters of at most this many words, 32 MB each.
_MAX_SEGMENT_WORDS = 1 << 22


@dataclass(frozen=True)
class SegmentedBloomFilter:
    """A Bloom filter whose segment i is stored in `words[bounds[i] : bounds[i + 1]]`."""

    words: np.ndarray
    bounds: np.ndarray


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    words: int,
    max_bytes: int = 128 * 1024 * 1024,
) -> SegmentedBloomFilter:
    """Build a Bloom filter of the duplicates among the 64-bit hashes `hash_fn` computes from `df`.

    The seen filter has at least `words` words. The result is capped at `max_bytes`, with a minimum
    of one word per segment. If the duplicates need more space, the false positive rate increases.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = max(min(num_partitions, words), -(-words // _MAX_SEGMENT_WORDS))
    segment_words = _next_power_of_two(-(-words // segments))

    def partition_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(hashes := hash_fn(batch)):
                yield _group_by_segment(hashes, segments)

    partitioned = repartition_and_sort(
        df.mapInArrow(partition_hashes, "segment long, hashes binary"), ["segment"]
    )
    build_fn = partial(
        _build_segments, segments, segment_words, max(1, max_bytes // 8 // segments)
    )
    segment_filters = [np.zeros(1, np.uint64)] * segments
    for segment, bits in partitioned.mapInArrow(
        build_fn, "segment long, words binary"
    ).collect():
        segment_filters[segment] = np.frombuffer(bits, np.uint64)
    return SegmentedBloomFilter(
        np.concatenate(segment_filters), offsets(list(map(len, segment_filters)))
    )


def might_be_duplicate(
    bloom_filter: SegmentedBloomFilter, hashes: np.ndarray
) -> np.ndarray:
    """Test each hash for membership in the duplicate filter. False positives are possible."""
    segment_sizes = np.diff(bloom_filter.bounds)
    raw_index, segment = _locate(hashes, len(segment_sizes))
    mask = _compute_bit_masks(hashes)
    return (
        bloom_filter.words[
            bloom_filter.bounds[segment] + raw_index % segment_sizes[segment]
        ]
        & mask
        == mask
    )


def _locate(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (before reduction modulo the segment length) and segment."""
    return np.divmod(
        (hashes >> np.uint64(6 * _BITS_PER_HASH)).astype(np.int64), segments
    )


def _compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_HASH):
        mask |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return mask


def _group_by_segment(hashes: np.ndarray, segments: int) -> pa.RecordBatch:
    """Return one row of sorted hashes per segment, keeping at most two copies of each hash."""
    hashes = np.sort(hashes)
    hashes = hashes[rank_in_run(hashes) < 2]
    _, segment = _locate(hashes, segments)
    order = np.argsort(segment, kind="stable")
    hashes, segment = hashes[order], segment[order]
    bounds = run_bounds(segment)
    hash_buffers = [hashes[start:stop].tobytes() for start, stop in pairwise(bounds)]
    return pa.record_batch({"segment": segment[bounds[:-1]], "hashes": hash_buffers})


def _build_segments(
    segments: int, words: int, max_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for segment, segment_rows in groupby(rows, itemgetter("segment")):
        (seen_filter, duplicate_filter), duplicate_count = (
            np.zeros((2, words), np.uint64),
            0,
        )
        for row in segment_rows:
            hashes = np.frombuffer(row["hashes"], np.uint64)
            word_index = _locate(hashes, segments)[0] % words
            mask = _compute_bit_masks(hashes)
            is_seen = (seen_filter[word_index] & mask == mask) | (
                rank_in_run(hashes) > 0
            )
            is_new_duplicate = is_seen & (duplicate_filter[word_index] & mask != mask)
            np.bitwise_or.at(seen_filter, word_index, mask)
            np.bitwise_or.at(
                duplicate_filter, word_index[is_new_duplicate], mask[is_new_duplicate]
            )
            duplicate_count += int(is_new_duplicate.sum())
        folded = _fold_filter(
            duplicate_filter,
            _next_power_of_two(-(-duplicate_count * BITS_PER_ITEM // 64)),
            max_words,
        )
        yield pa.record_batch({"segment": [segment], "words": [folded.tobytes()]})


def _fold_filter(words: np.ndarray, target_words: int, max_words: int) -> np.ndarray:
    """OR a filter's halves together until it fits both size limits. Adds no false negatives."""
    while len(words) > min(target_words, max_words):
        words = np.bitwise_or(*np.split(words, 2))
    return words


def _next_power_of_two(number: int) -> int:
    return 1 << max(number - 1, 0).bit_length()
