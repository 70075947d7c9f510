"""Word shingle sets and their MinHash signatures.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size yields one shingle of all its words, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosewatch.llm.arrays import (
    combine_hashes,
    hash_strings,
    offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)

_SHINGLE_BATCH_SIZE = 1024


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    return _build_shingle_sets(hashes, word_counts, shingle_size, combine_hashes)


def encode_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted ids that are collision-free within this batch."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_ids = words.indices.to_numpy().astype(np.int64) + 1
    return _build_shingle_sets(word_ids, word_counts, shingle_size, _encode_pairs)


def compute_minhash_signature(
    hashes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash of the minimum shingle per permutation (an odd 32-bit multiplier)."""
    halves = hashes.view(np.uint32).reshape(-1, 2)
    sort_keys = halves[:, 1].copy()
    # Process long texts in batches, comparing each batch against the running minima.
    min_indices = np.empty(0, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, len(hashes))
        candidates = np.concatenate([min_indices, np.arange(start, stop)])
        min_indices = candidates[
            np.multiply.outer(multipliers, sort_keys[candidates]).argmin(axis=1)
        ]
    return halves[min_indices, 0] ^ halves[min_indices, 1]


def _build_shingle_sets(
    words: np.ndarray,
    word_counts: np.ndarray,
    shingle_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    # Zero-pad short texts to the length of one shingle.
    lengths = np.maximum(word_counts, shingle_size)
    starts = offsets(lengths)[:-1]
    padded = np.zeros(lengths.sum(), words.dtype)
    padded[concat_ranges(starts, word_counts)] = words
    shingles = padded
    for position in range(1, shingle_size):
        shingles = combine(shingles[:-1], padded[position:])
    stops = starts + np.where(word_counts > 0, lengths - shingle_size + 1, 0)
    return [sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = pa.array(first << 32 | second)
    return pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
