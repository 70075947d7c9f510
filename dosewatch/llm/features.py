"""Hashed binary features of full texts for the linear classifiers."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosewatch.functions.sql import exprs
from dosewatch.llm.arrays import (
    combine_hashes,
    strings_from_buffers,
    hash_strings,
    offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
    strings_to_buffers,
    slice_text_batches,
)
from dosewatch.llm.tables import sample_by_hash
from dosewatch.sources.scratch import materialize_with_size

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS

# Non-ASCII quotes, dashes and other punctuation to trim from tokens.
_TYPOGRAPHIC_MARKS = "“”„‘’‚«»‹›…—–¿¡。、，！？"
_STEM_LENGTH = 5


def _build_byte_table(replacements: dict[str, str]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for characters, replacement in replacements.items():
        table[list(map(ord, characters))] = ord(replacement)
    return table


_PUNCTUATION_TABLE = _build_byte_table({string.punctuation: " "})
_SHAPE_TABLE = _build_byte_table(
    {
        string.ascii_lowercase + "".join(map(chr, range(128, 256))): "a",
        string.ascii_uppercase: "A",
        string.digits: "0",
    }
)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format: row i has the `features` from `bounds[i]` to `bounds[i + 1]`."""

    features: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        return self.features[self.bounds[index] : self.bounds[index + 1]]

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product. Each row's sum is independent of the other rows."""
        sums = np.zeros(len(self))
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums[non_empty] = np.add.reduceat(
            weights[self.features], self.bounds[non_empty], dtype=float
        )
        return sums

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.features)


Featurizer = Callable[[pa.Array], SparseBinaryMatrix]


def word_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Extract each text's word shapes, lowercased words without punctuation, and their stems."""
    words, counts = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), counts)
    codes = words.indices.to_numpy()
    data, bounds = strings_to_buffers(words.dictionary)
    tokens, token_counts = split_words(
        strings_from_buffers(_PUNCTUATION_TABLE[data], bounds)
    )
    normalized = pc.utf8_trim(pc.utf8_lower(tokens.dictionary), _TYPOGRAPHIC_MARKS)
    stem_hashes = ~hash_strings(pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH))
    token_rows = np.repeat(rows, token_counts[codes])
    token_codes = tokens.indices.to_numpy()[
        concat_ranges(offsets(token_counts)[codes], token_counts[codes])
    ]
    occurrences = [
        (token_rows, hashes[token_codes])
        for hashes in (hash_strings(normalized), stem_hashes)
    ]
    return _build_feature_matrix(
        len(texts), [*occurrences, (rows, _hash_word_shapes(words, rows))]
    )


def ngram_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Extract each text's word unigrams and bigrams, and word-shape n-grams up to trigrams."""
    words, counts = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), counts)
    word_hashes = hash_strings(pc.ascii_lower(words.dictionary))[
        words.indices.to_numpy()
    ]
    occurrences = [
        *_hash_ngrams(rows, word_hashes, 2),
        *_hash_ngrams(rows, _hash_word_shapes(words, rows), 3),
    ]
    return _build_feature_matrix(len(texts), occurrences)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Iterable], output_ddl: str
) -> DataFrame:
    """Apply `func` to `text` in batches, replacing it with the columns declared in `output_ddl`."""
    passthrough_df = df.drop("text")
    output_schema = StructType.fromDDL(output_ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passthrough = batch.drop_columns("text")
            names = passthrough.schema.names + output_schema.names
            yield pa.record_batch(
                [*passthrough.columns, *func(batch["text"])], names=names
            )

    sanitized_df = df.withColumn("text", F.expr("make_valid_utf8(text)"))
    return sanitized_df.mapInArrow(
        map_batches, StructType([*passthrough_df.schema.toNullable(), *output_schema])
    )


def encode_binary_labels(labels: DataFrame, columns: list[str]) -> DataFrame:
    """Return (`doc_id`, `labels`), encoding `columns` as an array of 1, 0 or -1 (missing or invalid).

    Conflicting labels for an id resolve to 1. Rows with a null id or no valid label are dropped.
    """
    label_exprs = (
        f"nvl(max(CASE double(`{c}`) WHEN 1 THEN 1 WHEN 0 THEN 0 END), -1)"
        for c in columns
    )
    merged = labels.groupBy("doc_id").agg(
        *exprs(f"array({', '.join(label_exprs)}) AS labels")
    )
    return merged.filter("doc_id IS NOT NULL AND array_max(labels) >= 0")


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> tuple[SparseBinaryMatrix, pa.Table]:
    """Return features, `labels` and `text_hash` for a seeded sample of distinct labelled texts.

    The sample is limited to `max_rows` untruncated texts and `max_bytes` in total. Sampling uses ids
    and sizes, so only the selected texts are featurized. Texts are deduplicated so that copies
    cannot dominate the sample or leak across a train/validation split.
    """
    doc_sizes = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "octet_length(text) AS bytes"
    )
    texts = doc_sizes.join(labels, "doc_id").groupBy("text_hash", "bytes")
    texts = materialize_with_size(texts.agg(F.expr("min((doc_id, labels)) AS first")))
    candidates = sample_by_hash(texts.rows, max_rows, "text_hash", seed, texts.count)
    running_bytes_sql = (
        f"sum(nvl(bytes, 0)) OVER (ORDER BY xxhash64({seed}L, text_hash)) AS spent"
    )
    selected = candidates.filter(f"nvl(bytes, 0) <= {max_bytes}").selectExpr(
        "first.*", "text_hash", running_bytes_sql
    )
    selected = materialize_with_size(
        selected.filter(f"spent <= {max_bytes}").drop("spent")
    )
    hashed_docs = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    sample = hashed_docs.join(
        selected.for_join(), ["doc_id", "text_hash"]
    ).dropDuplicates(["text_hash"])
    table = map_texts(
        sample, lambda t: [featurize(t).as_lists()], "features array<int>"
    ).toArrow()
    table = table.sort_by("text_hash")
    features = table["features"].combine_chunks()
    return SparseBinaryMatrix(
        features.values.to_numpy(), np.asarray(features.offsets)
    ), table.drop("features")


def to_dense_weights(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Convert sparse feature weights to a dense vector for fast lookups."""
    dense = np.zeros(FEATURES, np.float32)
    dense[features] = weights
    return dense


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _hash_word_shapes(words: pa.DictionaryArray, rows: np.ndarray) -> np.ndarray:
    """Hash each word's shape (e.g. `Aa0,` for `Route66,`), using 0 if it repeats the previous word."""
    data, bounds = strings_to_buffers(words.dictionary)
    data = _SHAPE_TABLE[data]
    codes = words.indices.to_numpy()
    is_run_start = np.append(True, data[1:] != data[:-1])[: len(data)]
    is_run_start[bounds[:-1]] = True
    shapes = strings_from_buffers(
        data[is_run_start], offsets(is_run_start)[bounds]
    ).dictionary_encode()
    hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][codes]
    hashes[1:][(codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])] = 0
    return hashes


def _hash_ngrams(
    rows: np.ndarray, hashes: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield rows, hashes
    ngrams = hashes
    for shift in range(1, max_n):
        ngrams = combine_hashes(ngrams[:-1], hashes[shift:])
        in_same_text = rows[shift:] == rows[:-shift]
        yield rows[shift:][in_same_text], ngrams[in_same_text]


def _build_feature_matrix(
    n_rows: int, occurrences: list[tuple[np.ndarray, np.ndarray]]
) -> SparseBinaryMatrix:
    entries = [
        rows << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for rows, hashes in occurrences
    ]
    entries = sorted_distinct(np.concatenate(entries))
    bounds = np.searchsorted(entries, np.arange(n_rows + 1) << FEATURE_BITS)
    return SparseBinaryMatrix((entries & (FEATURES - 1)).astype(np.int32), bounds)
