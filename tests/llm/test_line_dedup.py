"""Tests for line deduplication against a reference implementation that uses exact counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dosewatch.llm.bloom import (
    BITS_PER_ITEM,
    might_be_duplicate,
    build_duplicate_filter,
)
from dosewatch.llm.line_dedup import (
    drop_lines,
    find_repeated_lines,
    remove_repeated_lines,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    ascii_lower,
    generate_text,
    table,
    with_conflicting_columns,
)


def key_of(line: str) -> str:
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(
    docs: list[tuple], min_chars: int, keep_first: bool
) -> list[tuple]:
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in sorted(docs)]
    doc_freq = Counter(key for _, lines in doc_lines for key in set(map(key_of, lines)))
    seen, results = set(), []
    for doc_id, lines in doc_lines:
        retained_lines = []
        for line, key in zip(lines, map(key_of, lines)):
            if (
                doc_freq[key] < 3
                or len(key) < min_chars
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(0, 500_000, 1, 4).selectExpr(
        "xxhash64(id % 490000) AS hash"
    )
    num_words = 500_000 * BITS_PER_ITEM // 64
    bloom_filter = build_duplicate_filter(
        hashes_df, lambda batch: batch[0].to_numpy().view("u8"), num_words
    )
    values, counts = np.unique(
        hashes_df.toArrow()[0].to_numpy().view("u8"), return_counts=True
    )
    is_candidate = might_be_duplicate(bloom_filter, values)
    assert is_candidate[counts > 1].all() and is_candidate[counts == 1].mean() < 0.03


@pytest.mark.parametrize(
    "max_bytes, most_bytes, most_suspected", [(1 << 20, 1 << 16, 0.03), (64, 64, 1)]
)
def test_bloom_filter_is_sized_by_duplicate_count_and_respects_max_bytes(
    spark, max_bytes, most_bytes, most_suspected
):
    # A third of the rows share one hot key, and 1,000 other hashes each occur in two partitions.
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 ELSE id % 1498500 END"
    hashes_df = spark.range(0, 1_500_000, 1, 4).selectExpr(
        f"xxhash64({key_expr}) AS hash"
    )
    num_words = 1_500_000 * BITS_PER_ITEM // 64
    bloom_filter = build_duplicate_filter(
        hashes_df, lambda batch: batch[0].to_numpy().view("u8"), num_words, max_bytes
    )
    values, counts = np.unique(
        hashes_df.toArrow()[0].to_numpy().view("u8"), return_counts=True
    )
    is_candidate = might_be_duplicate(bloom_filter, values)
    assert bloom_filter.words.nbytes <= most_bytes and (counts > 1).sum() == 1001
    assert (
        is_candidate[counts > 1].all()
        and is_candidate[counts == 1].mean() <= most_suspected
    )


@pytest.mark.parametrize(
    "min_chars, keep_first, filter_bytes", [(1, False, 1 << 20), (2, True, 8)]
)
def test_results_are_exact_regardless_of_filter_size(
    spark, either_join, min_chars, keep_first, filter_bytes
):
    rng = random.Random(0)
    common_lines = [
        "Menu",
        " menu\r",
        "\x0bMENU",
        "menu\xa0",
        "É",
        "é",
        "",
        " ",
        "🙂",
        "ab",
    ]

    def generate_line() -> str:
        return rng.choice(
            [
                rng.choice(common_lines),
                generate_text(rng, 1, 150),
                generate_text(rng, 5),
            ]
        )

    docs = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(8))))
        for n in range(300)
    ]
    docs += [(300, None), (301, "alone\n" * 5), (-1, "menu\nown line\n" * 60_000)]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "key", "dropped", "n_lines"
    )
    repeated_lines_df = find_repeated_lines(
        docs_df, 3, min_chars, keep_first, filter_bytes
    )
    assert sorted(
        drop_lines(docs_df, repeated_lines_df).collect()
    ) == reference_line_dedup(docs, min_chars, keep_first)


def test_dedup_preserves_columns_and_drops_only_newly_empty_documents(spark):
    rows = [(None, "ad\nx\nad"), (1, "ad\n "), (2, "y\nAD"), (2, "y\nAD"), (2, "ad\nz")]
    rows += [(3, None), (4, "")]
    conflicting_cols = ("doc", "lines", "dropped")
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), *conflicting_cols
    )
    actual = Counter(
        map(tuple, remove_repeated_lines(docs_df, min_documents=3).collect())
    )
    expected = [(None, "ad\nx"), (2, "y"), (2, "y"), (2, "z"), (3, None), (4, "")]
    assert actual == Counter(row + conflicting_cols for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, DOCS_SCHEMA, [])).isEmpty()
