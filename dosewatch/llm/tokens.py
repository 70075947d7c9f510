"""Batch-encode texts to token ids with a `tokenizers` vocabulary."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from dosewatch.llm.arrays import (
    strings_from_buffers,
    offsets,
    run_bounds,
    strings_to_buffers,
)

# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORDS_PER_STRING = 64
_WORDS_PER_LOOKUP = 1 << 16
# Tokenizer output takes about 100x the memory of the input text.
_BYTES_PER_CALL = 256 * 1024


class BatchEncoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level vocabulary never merges across the space before a word. For such vocabularies, each
    distinct word in the batch is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = None
        if _encodes_words_independently(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.fromiter(map(len, tokens), np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, bounds = strings_to_buffers(texts)
        if self._token_bytes is None or not len(data):
            ids, counts = map(np.concatenate, zip(*self._encode_parts(data, bounds)))
            return ids, offsets(counts)
        words, text_offsets = _pretokenize(data, bounds)
        word_tokens = self._encode_words(words.dictionary)
        word_indices = words.indices
        token_offsets = offsets(
            word_tokens.value_lengths().cast(pa.int32()).take(word_indices).to_numpy()
        )
        ids = np.empty(token_offsets[-1], np.uint32)
        for start in range(0, len(word_indices), _WORDS_PER_LOOKUP):
            chunk_ids = word_tokens.take(
                word_indices[start : start + _WORDS_PER_LOOKUP]
            ).values
            ids[token_offsets[start] : token_offsets[start] + len(chunk_ids)] = (
                chunk_ids
            )
        return ids, token_offsets[text_offsets]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode concatenated words, then recover the word boundaries from token byte lengths."""
        data, bounds = strings_to_buffers(words)
        can_concat = _word_start_mask(data)[bounds[:-1]] & (np.diff(bounds) > 1)
        can_concat[::_WORDS_PER_STRING] = False
        chunks = self._encode_parts(data, bounds[np.append(~can_concat, True)])
        ids = np.concatenate([ids for ids, _ in chunks])
        token_offsets = np.searchsorted(offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_parts(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[int]]]:
        strings = strings_from_buffers(data, bounds)
        for start, stop in pairwise(run_bounds(bounds[1:] // _BYTES_PER_CALL)):
            chunk = strings[start:stop].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            ids = chain.from_iterable(encoding.ids for encoding in encodings)
            yield np.fromiter(ids, np.uint32), list(map(len, encodings))


def _pretokenize(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return words and per-text word offsets, splitting off commas and periods after letters."""
    is_boundary = np.append(_word_start_mask(data), True)
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, splits).dictionary_encode(), np.searchsorted(
        splits, bounds
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    return np.append((data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]], False)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(" ,.")
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
