"""Tests for data mixing: weighted per-source targets and sampling whole documents to meet them."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosewatch.llm.jobs import MIX_CONFIG
from dosewatch.llm.mixing import apply_mix, fit_budget, nearest_subset_sum, plan_mix
from tests.llm.corpus import generate_text, table, with_conflicting_columns, split_words

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def compute_capped_targets(source_sizes: Counter) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None, database=None)
def test_nearest_subset_sum_matches_brute_force(histogram, budget):
    lengths, counts = (
        np.array(list(v), np.int64) for v in (histogram, histogram.values())
    )
    selected_counts = nearest_subset_sum(lengths, counts, budget)
    sums = [
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    ]
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_is_exact_for_large_source_without_length_bias():
    lengths = np.arange(1, 3001)
    counts = 10**13 // lengths**3 + 1
    budget = int(lengths @ counts * 0.37)
    selected_counts = fit_budget(
        lengths, counts, budget, 1 << 16, np.random.default_rng(0)
    )
    assert lengths @ selected_counts == budget
    assert selected_counts[1500:].sum() / counts[1500:].sum() == pytest.approx(
        0.37, abs=0.01
    )


def test_fit_budget_handles_documents_longer_than_subset_sum_table():
    lengths = np.array([3, 1000, 5000])
    counts = np.array([40, 2, 1])
    for budget in (90, 1060, 2100, 4900, 6030, 7120):
        selected_counts = fit_budget(
            lengths, counts, budget, 128, np.random.default_rng(0)
        )
        assert abs(lengths @ selected_counts - budget) <= 100


def test_plan_meets_source_targets_regardless_of_partitioning(spark, either_join):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "é", "￿", "🙂", "", None] * 2 + ["b"]
    lengths = (rng.choice([7, rng.randrange(60)]) for _ in range(2000))
    docs = [
        (n, rng.choice(sources), generate_text(rng, length))
        for n, length in enumerate(lengths)
    ]
    docs += [(2000, "blank", None), (2001, "blank", " "), (2002, "hot", "a\xa0b\x0bc")]
    docs_df = table(spark, SOURCE_DOCS_SCHEMA, docs)
    plan = sorted(plan_mix(docs_df, **MIX_CONFIG, exact_budget=512).collect())
    assert plan == sorted(
        plan_mix(docs_df.repartition(5), **MIX_CONFIG, exact_budget=512).collect()
    )
    assert [row.size for row in plan] == [len(split_words(text)) for *_, text in docs]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_capped_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5 and 0 <= row.copies <= 2
        )


def test_plan_respects_named_weights_and_varies_with_seed(spark):
    docs_df = table(
        spark, SOURCE_DOCS_SCHEMA, [(n, "abc"[n % 3], "word") for n in range(300)]
    )
    first_plan, second_plan = (
        plan_mix(docs_df, {"a": 3, "b": 1}, total_share=0.2, seed=seed)
        .filter("copies > 0")
        .collect()
        for seed in (0, 1)
    )
    assert Counter(row.source for row in first_plan) == {"a": 45, "b": 15}
    assert len(first_plan) == len(second_plan) and set(first_plan) != set(second_plan)


def test_apply_mix_replicates_full_rows_including_edge_cases(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x y"),
        (2, "a", "y z"),
        (3, "a", None),
    ]
    rows.append((4, None, "w " * 300_000))
    docs_df = with_conflicting_columns(
        table(spark, SOURCE_DOCS_SCHEMA, rows), "key", "copies", "size"
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, {"a": 1, None: 50_000}, 600_012 / 300_008, 2)
    )
    assert mixed_df.columns == docs_df.columns
    actual = Counter((row.source, row.copies) for row in mixed_df.collect())
    assert actual == {("a", "copies"): 6, (None, "copies"): 2}


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, SOURCE_DOCS_SCHEMA, [])
    assert apply_mix(docs_df, plan_mix(docs_df, **MIX_CONFIG)).isEmpty()
