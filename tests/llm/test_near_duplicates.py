"""Tests for the chosen-path join and connected components against a brute-force baseline."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dosewatch.llm import chosen_path, components
from dosewatch.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from dosewatch.llm.components import find_connected_components
from dosewatch.llm.shingles import hash_shingles, compute_minhash_signature
from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    DOCS_SCHEMA,
    ascii_lower,
    generate_text,
    smallest_in_component,
    table,
    with_conflicting_columns,
    words,
    split_words,
)
from tests.support import configured


def brute_force_duplicate_classes(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        tokens = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)) if tokens
        }
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * len(left | right)
    )
    roots = smallest_in_component(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return tokens


def collect_duplicate_classes(docs_df, config: ChosenPathConfig) -> list[tuple]:
    return sorted(map(tuple, cluster_near_duplicates(docs_df, config).collect()))


def test_clusters_match_brute_force_with_oversized_leaves(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_BLOCK_ROWS", 20)
    rng, texts = random.Random(0), []
    for size in (2, 3, 8, 90):
        original = words(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    shared_prefix = words(rng, 70)
    texts += [shared_prefix + words(rng, rng.randrange(30)) for _ in range(50)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    config = ChosenPathConfig(0.85, recall=0.999_999, leaf_rows=16, depth=2)
    assert collect_duplicate_classes(
        table(spark, DOCS_SCHEMA, docs), config
    ) == brute_force_duplicate_classes(docs, 85)


def test_clustering_handles_exact_threshold_and_extreme_text_lengths(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 24)
    below_threshold = words(rng, 23)
    long_text = generate_text(rng, 400_000)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:21],
            below_threshold,
            below_threshold[:20],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "oNE\x0btwo ",
        "one two three",
        "É",
        "é",
    ]
    texts += [
        "a\xa0b",
        "a b",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
        long_text,
        "start " + long_text,
    ]
    docs = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "id", "kept", "tokens"
    )
    actual = collect_duplicate_classes(docs_df, ChosenPathConfig(0.85))
    assert actual == brute_force_duplicate_classes(docs, 85)
    assert [row[2] for row in actual[:4]] == [0, 0, 2, 3]


def test_large_cluster_verifies_about_one_pair_per_document(spark, monkeypatch):
    rng = random.Random(2)
    original_confirm = chosen_path._confirm
    pair_counts = []
    original = words(rng, 300)
    docs = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(600)
    ]

    def confirm_spy(roles_df, *args):
        pair_counts_df = roles_df.groupBy("node").agg(
            F.expr("count_if(asks) * count_if(offers)")
        )
        pair_counts.extend(count for _, count in pair_counts_df.collect())
        return original_confirm(roles_df, *args)

    monkeypatch.setattr(chosen_path, "_confirm", confirm_spy)
    assert {
        row[2]
        for row in collect_duplicate_classes(
            table(spark, DOCS_SCHEMA, docs), ChosenPathConfig()
        )
    } == {0}
    assert sum(pair_counts) < 2 * len(docs)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 100)
    retained_rows = [
        (1, text),
        (3, "other"),
        (4, None),
        (5, None),
        (None, text),
        (6, "a b c d e f g"),
    ]
    dropped_rows = [(1, text), (2, text + " more"), (6, "shorter")]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, retained_rows + dropped_rows), "doc", "kept"
    )
    actual = sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=str)
    assert actual == sorted((row + ("doc", "kept") for row in retained_rows), key=str)


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_duplicate_classes(table(spark, DOCS_SCHEMA, []), ChosenPathConfig())
        == []
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    tokens = words(random.Random(4), 4004, 10**9)
    shingle_sets = hash_shingles(
        pa.array([" ".join(tokens), " ".join(tokens[:3004])]), 5
    )
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=4000, dtype=np.uint32) | 1
    )
    signature_a, signature_b = (
        compute_minhash_signature(hashes, multipliers) for hashes in shingle_sets
    )
    assert abs((signature_a == signature_b).mean() - 0.75) < 0.03


def test_finds_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 10)
    rng = random.Random(5)
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 160)
    edges = [*zip(ids[:59], ids[1:60]), *((ids[60], leaf) for leaf in ids[61:100])]
    edges += [tuple(rng.choices(ids[100:], k=2)) for _ in range(40)]
    with configured(spark, CLUSTER_LIKE_CONF):
        edges_df = table(spark, "a long, b long", edges).repartition(6)
        actual = find_connected_components(edges_df).rows.collect()
    expected = smallest_in_component(ids, edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )
