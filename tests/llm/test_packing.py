"""Tests for tokenization, best-fit decreasing bin packing and sequence assembly."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dosewatch.llm.packing import (
    DEFAULT_VOCABULARY,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from dosewatch.llm.tokens import BatchEncoder
from tests.llm.corpus import DOCS_SCHEMA, generate_text, table, with_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "a",
    "Word",
    "'s",
    "'",
    "12",
]
FRAGMENTS += ["é", "語", "🙂", "!", "<|endoftext|>", "\x00", "—", ",", "."]


@cache
def tokenizers(name: str = DEFAULT_VOCABULARY) -> tuple[Tokenizer, BatchEncoder]:
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def ids_of(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


def assert_packed(chunks: list, docs: list[tuple], window: int) -> None:
    """Assert that each token is in exactly one chunk and sequences are contiguous and fit `window`."""
    token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(token_ids[chunk.doc_id, chunk.copy])
            and chunk.start % window == 0
        )
        token_ids[chunk.doc_id, chunk.copy] += ids_of(chunk)
    assert all(
        chunk.doc_tokens == len(token_ids[chunk.doc_id, chunk.copy]) for chunk in chunks
    )
    actual = sorted((str(doc_id), ids) for (doc_id, _), ids in token_ids.items())
    assert actual == sorted(
        (str(doc_id), [*reference_token_ids(text), 1]) for doc_id, text in docs
    )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(max_examples=300, deadline=None, database=None)
def test_batch_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_token_ids(t, name) for t in texts
    ]


@given(st.lists(st.integers(1, 16), max_size=60))
@settings(deadline=None, database=None)
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or 16) - length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), 16)
    assert sorted(16 - np.bincount(bin_ids, lengths)) == sorted(remaining_capacities)


def test_packs_edge_case_documents_without_losing_tokens(spark):
    long_text = generate_text(random.Random(0), 30_000)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "same"),
        (4, "same"),
        (4, "other"),
        (None, "no id"),
    ]
    docs += [(5, " a" * 63), (6, " a" * 64), (7, "x" * 20_000)]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "copy", "shard", "length"
    )
    assert_packed(pack_documents(docs_df, window=64).collect(), docs, 64)


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = [(doc_id, generate_text(rng, rng.randrange(120))) for doc_id in range(1500)]
    docs_df = table(spark, DOCS_SCHEMA, docs)
    chunks, repartitioned_chunks = (
        sorted(pack_documents(source_df, window=128, shard_bytes=150_000).collect())
        for source_df in (docs_df, docs_df.repartition(5))
    )
    assert chunks == repartitioned_chunks
    assert_packed(chunks, docs, 128)
    sequence_ids = {chunk.sequence_id for chunk in chunks}
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) > 2
    assert sum(chunk.length for chunk in chunks) > 0.99 * 128 * len(sequence_ids)


def test_packs_heavily_duplicated_document_with_shard_size_limit(spark):
    docs = [(7, generate_text(random.Random(2), 1000))] * 450
    chunks = pack_documents(
        table(spark, DOCS_SCHEMA, docs), shard_bytes=900_000
    ).collect()
    assert_packed(chunks, docs, 2048)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunks_df = pack_documents(
        table(spark, DOCS_SCHEMA, [(1, " a" * 10), (2, " b" * 7)]), window=16
    )
    actual = sorted(
        map(ids_of, assemble_sequences(chunks_df, 16, pad_id=9).collect()), key=len
    )
    assert actual == [
        [*reference_token_ids(" b" * 7), 1],
        [*reference_token_ids(" a" * 10), 1, 9, 9, 9, 9, 9],
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(table(spark, DOCS_SCHEMA, [])).collect() == []
