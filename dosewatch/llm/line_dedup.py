"""Remove lines that repeat across documents, such as menus, notices and licence headers.

The first pass builds a pair of Bloom filters. The second keeps only the candidate lines that match
the seen-twice filter, and only these are shuffled: first by hash, then by actual text for hashes
that are frequent enough. The filters are only an optimisation; the result is exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import evaluate_once
from dosewatch.llm.arrays import slice_text_batches
from dosewatch.llm.bloom import (
    BITS_PER_ITEM,
    SegmentedBloomFilter,
    might_be_duplicate,
    build_duplicate_filter,
)
from dosewatch.llm.tables import unique_column_name, with_group_aggregates
from dosewatch.sources.scratch import materialize, materialize_with_size

_SPLIT_LINES_SQL = r"split(coalesce(text, ''), '\n')"


def find_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = True,
    max_filter_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Find the repeated lines to drop from (`doc_id`, `text`).

    Returns `doc_id`, `text_hash` and `dropped`, an array of zero-based line numbers. Documents
    with no lines to drop are omitted.

    Texts are split on line feeds. A line's key is the line stripped of ASCII whitespace, with A-Z
    lowercased. If a key has at least `min_chars` code points and occurs in at least
    `min_documents` rows, all its occurrences are dropped. With `keep_first`, its first occurrence
    in the document with the smallest id is kept.

    The seen-once filter grows with the number of lines. The seen-twice filter, which is broadcast,
    grows only with the number of distinct repeated lines, up to `max_filter_bytes`. Beyond that,
    false positives increase and more lines are shuffled.

    A null or empty text counts as one empty line. Every row counts as a document; rows with the
    same id and text drop the same lines, and null ids sort first. Other columns are ignored.
    """
    if min_documents < 2:
        raise ValueError("A repeated line needs at least two documents.")
    texts = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS text"
    )
    newline_count_sql = r"octet_length(text) - octet_length(replace(text, '\n'))"
    (num_lines,) = docs.selectExpr(
        f"count(*) + coalesce(sum({newline_count_sql}), 0)"
    ).first()
    num_words = num_lines * BITS_PER_ITEM // 64 + 1
    duplicate_filter = build_duplicate_filter(
        texts.select("text"), _hash_batch_lines, num_words, max_filter_bytes
    )
    candidates = _find_candidate_lines(texts, duplicate_filter).filter(
        f"length(string(key)) >= {min_chars}"
    )
    candidates = materialize(candidates.selectExpr("*", "xxhash64(key) AS key_hash"))
    count_agg = {"documents": ("sum", "1")}
    is_frequent = f"documents >= {min_documents}"
    frequent = with_group_aggregates(
        candidates, ["key_hash"], "doc_id", count_agg, is_frequent
    )
    frequent = materialize(frequent.drop("key_hash", "documents"))
    first_doc_agg = {"first": ("min", "(doc_id, text_hash)")}
    repeated = with_group_aggregates(
        frequent, ["key"], "doc_id", count_agg | first_doc_agg, is_frequent
    )
    num_kept_sql = "int(first = (doc_id, text_hash))" if keep_first else "0"
    line_drops = repeated.selectExpr(
        "doc_id",
        "text_hash",
        f"explode(slice(numbers, 1 + {num_kept_sql}, size(numbers))) AS number",
    )
    return line_drops.groupBy("doc_id", "text_hash").agg(
        F.expr("sort_array(collect_set(number)) AS dropped")
    )


def drop_lines(docs: DataFrame, line_drops: DataFrame) -> DataFrame:
    """Remove the lines listed in `line_drops` from each row of `docs`.

    Returns `doc_id`, the remaining `text`, the original line count `n_lines`, and `n_dropped`.
    """
    cleaned, dropped_col = _apply_line_drops(docs.select("doc_id", "text"), line_drops)
    return cleaned.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        f"{dropped_col}.n_lines",
        f"{dropped_col}.n_dropped",
    )


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines found by `find_repeated_lines(**options)`, keeping all columns of `docs`.

    A document is filtered out if dropping lines leaves it with only whitespace. Documents with no
    dropped lines are returned unchanged, even if their text is null or empty.
    """
    cleaned, dropped_col = _apply_line_drops(docs, find_repeated_lines(docs, **options))
    return cleaned.filter(rf"{dropped_col}.n_dropped = 0 OR text RLIKE r'\S'").drop(
        dropped_col
    )


def _apply_line_drops(docs: DataFrame, line_drops: DataFrame) -> tuple[DataFrame, str]:
    """Drop lines from `text` and add a struct column of `n_lines` and `n_dropped`.

    Returns the DataFrame and the name of the added column.
    """
    doc_id_col, text_hash_col, dropped_col, lines_col = (
        unique_column_name(docs, name)
        for name in ("doc", "text_hash", "dropped", "lines")
    )
    line_drops = (
        materialize_with_size(line_drops)
        .for_join()
        .toDF(doc_id_col, text_hash_col, dropped_col)
    )
    join_condition = F.expr(
        f"doc_id <=> {doc_id_col} AND xxhash64(text) = {text_hash_col}"
    )
    joined = docs.join(line_drops, join_condition, "left").withColumn(
        lines_col, F.expr(evaluate_once(_SPLIT_LINES_SQL))
    )
    kept_lines_sql = f"transform(array_except(sequence(0, size({lines_col}) - 1), {dropped_col}), n -> {lines_col}[n])"
    counts_sql = f"""struct(bigint(size({lines_col})) AS n_lines,
        bigint(coalesce(array_size({dropped_col}), 0)) AS n_dropped)"""
    text_sql = rf"IF({dropped_col} IS NULL, text, array_join({kept_lines_sql}, '\n'))"
    cleaned = joined.withColumns(
        {"text": F.expr(text_sql), dropped_col: F.expr(counts_sql)}
    )
    return cleaned.drop(doc_id_col, text_hash_col, lines_col), dropped_col


def _find_candidate_lines(
    texts: DataFrame, duplicate_filter: SegmentedBloomFilter
) -> DataFrame:
    """Return one row per document and candidate duplicate `key`, with its line `numbers`."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(duplicate_filter)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_lines = list(map(_group_lines_by_key, batch["text"].to_pylist()))
            is_candidate = might_be_duplicate(
                broadcast_filter.value, _hash_line_keys(doc_lines)
            )
            doc_indices = np.repeat(
                np.arange(len(doc_lines)), list(map(len, doc_lines))
            )[is_candidate]
            keys = compress(chain.from_iterable(doc_lines), is_candidate)
            line_numbers = compress(
                chain.from_iterable(map(dict.values, doc_lines)), is_candidate
            )
            candidates = batch.drop_columns("text").take(doc_indices)
            candidates = candidates.append_column(
                "key", pa.array(list(keys), pa.binary())
            )
            yield candidates.append_column(
                "numbers", pa.array(list(line_numbers), pa.list_(pa.int32()))
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, key binary, numbers array<int>"
    return texts.mapInArrow(find_candidates, schema)


def _normalize_lines(text: bytes | None) -> Iterator[bytes]:
    # On bytes, `lower` and `strip` affect only A-Z and ASCII whitespace.
    return map(bytes.strip, (text or b"").lower().split(b"\n"))


def _group_lines_by_key(text: bytes | None) -> dict[bytes, list[int]]:
    line_numbers: dict[bytes, list[int]] = {}
    for line_number, key in enumerate(_normalize_lines(text)):
        line_numbers.setdefault(key, []).append(line_number)
    return line_numbers


def _hash_batch_lines(batch: pa.RecordBatch) -> np.ndarray:
    return _hash_line_keys(
        set(_normalize_lines(text.as_py())) for text in batch["text"]
    )


def _hash_line_keys(docs: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(docs)), np.uint64
    )
