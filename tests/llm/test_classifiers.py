"""Tests for the toxicity classifier chain and the quality model. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dosewatch.llm.features import (
    encode_binary_labels,
    ngram_features,
    sample_training_data,
    word_features,
)
from dosewatch.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from dosewatch.llm.toxicity import drop_toxic, fit_chain, score_toxicity, train_chain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

CATEGORIES = ["insult", "threat", "severe"]
HARM_LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"
QUALITY_LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def harmful(spark):
    """Return documents, their toxicity labels, and a classifier chain trained on the first 900."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(1200):
        has_insult = rng.random() < 0.25
        has_threat = rng.random() < 0.25
        tokens = words(rng, rng.randrange(5, 80), 300)
        tokens += [rng.choice(["Dolt!", "“nitwit”", "you,oaf"])] * has_insult
        tokens += [rng.choice(["smite", "THRASH"])] * has_threat
        docs.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult and has_threat))
        )
    docs_df = table(spark, DOCS_SCHEMA, docs)
    return (
        docs_df,
        labels,
        fit_chain(docs_df, table(spark, HARM_LABELS_SCHEMA, labels[:900]), CATEGORIES),
    )


def test_classifier_chain_is_accurate_on_held_out_documents(harmful):
    docs_df, labels, chain = harmful
    scores = np.array(sorted(score_toxicity(docs_df, chain).collect()))[900:, 1:]
    assert ((scores >= 0.5) == np.array(labels)[900:, 1:]).mean(axis=0).min() >= 0.99
    assert (chain.links["severe"].earlier > 0).all()


def test_classifier_chain_trains_on_out_of_fold_predictions():
    """A word that leaks the label in only one fold must not improve that fold's predictions."""
    folds = np.arange(400) % 4
    targets = (np.arange(400) // 4 % 2)[:, None]
    texts = [
        f"{fold}tell" if label else "9plain"
        for fold, label in zip(folds, targets[:, 0])
    ]
    (classifier,), out_of_fold = train_chain(
        word_features(pa.array(texts)), targets, folds, 90
    )
    assert len(classifier.features) and out_of_fold.max() < 0.5


def test_drops_only_toxic_rows_regardless_of_length_id_or_columns(
    spark, harmful, either_join
):
    long_text = generate_text(random.Random(1), 400_000, 300)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "w1"),
        (4, "w1"),
        (None, "w2"),
        (6, "w3"),
    ]
    toxic_rows = [(5, long_text + " nitwit"), (6, "dolt"), (None, "oaf, you")]
    conflicting_cols = ("insult", "_doc", "_text_hash")
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, clean_rows + toxic_rows), *conflicting_cols
    )
    actual = drop_toxic(docs_df, harmful[2], "insult").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        (r + conflicting_cols for r in clean_rows), key=str
    )


def test_quality_model_is_accurate_on_held_out_documents(spark):
    rng, docs, labels = random.Random(2), [], []
    low_quality_formatters = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * 30,
    ]
    for doc_id in range(1000):
        is_high_quality = rng.random() < 0.8
        formatter = " ".join if is_high_quality else rng.choice(low_quality_formatters)
        docs.append((doc_id, formatter(words(rng, rng.randrange(10, 200), 800))))
        labels.append((doc_id, int(is_high_quality)))
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2002, generate_text(rng, 400_000, 800)),
        (2001, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs + edge_cases), "score", "labels", "features"
    )
    model = fit_quality_model(
        docs_df, table(spark, QUALITY_LABELS_SCHEMA, [*labels[:700], (2000, None)])
    )
    scores = np.array(sorted(score_quality(docs_df, model).collect()))[:, 1]
    expected = np.array(labels)[700:, 1]
    assert ((scores[700:1000] >= 0.5) == expected).mean() >= 0.98
    assert np.abs(scores[700:1000] - expected).mean() < 0.1
    assert len(scores) == 1004 and 0 <= scores.min() and scores.max() <= 1
    assert scores[1000] == scores[1001] == scores[1002]


def test_log_count_ratios_match_known_values():
    rows = [np.array(row) for row in ([0, 1], [0, 2], [1], [0])]
    ratios = log_count_ratios(rows, np.array([True, True, False, True]))
    assert ratios[:3] == pytest.approx(
        [np.log((4 / 6) / (1 / 3)), np.log((2 / 6) / (2 / 3)), 0]
    )


def test_dual_coordinate_descent_minimizes_svm_objective():
    rng = np.random.default_rng(3)
    feature_mask = rng.random((80, 6)) < 0.5
    feature_values = rng.normal(size=6)
    inputs = np.column_stack([feature_mask * feature_values, np.ones(80)])
    labels = np.sign(inputs @ rng.normal(size=7) + rng.normal(size=80))
    rows = list(map(np.flatnonzero, feature_mask))
    fitted_weights = np.append(
        *dual_coordinate_descent(rows, feature_values, labels, 0.5, rng)
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(0, 1 - labels * (inputs @ weights)).sum()
        )

    perturbed_weights = fitted_weights + 0.05 * rng.normal(size=(500, 7))
    assert objective(fitted_weights) <= 1.002 * min(map(objective, perturbed_weights))


@pytest.mark.parametrize("featurize", [word_features, ngram_features])
def test_features_are_independent_of_batching(featurize):
    texts = [None, "a b b", "b ... c", "", " \n", "c", "É, é"]
    unbatched_features = [
        featurize(pa.array([text], pa.string())).row(0).tolist() for text in texts
    ]
    assert featurize(pa.array(texts)).as_lists().to_pylist() == unbatched_features


def test_training_sample_respects_limits_and_deduplicates_texts(spark):
    rows = [(n, "copied" if n < 300 else f"text {n:05}") for n in range(400)]
    labels = [(n, 1) for n in range(400)] + [(5, 0), (None, 1)]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    labels_df = table(spark, QUALITY_LABELS_SCHEMA, labels)
    for max_rows, max_bytes, expected in [
        (500, 10_000, 101),
        (30, 10_000, 30),
        (500, 200, 20),
    ]:
        sample_args = (
            docs_df,
            encode_binary_labels(labels_df, ["quality"]),
            word_features,
            max_rows,
            max_bytes,
            0,
        )
        assert len(sample_training_data(*sample_args)[0]) == expected


def test_empty_labels_yield_low_toxicity_and_neutral_quality_scores(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(1, "dolt")])
    empty_df = table(spark, DOCS_SCHEMA, [])
    chain = fit_chain(empty_df, table(spark, HARM_LABELS_SCHEMA, []), CATEGORIES)
    model = fit_quality_model(docs_df, table(spark, QUALITY_LABELS_SCHEMA, []))
    assert max(score_toxicity(docs_df, chain).first()[1:]) < 0.2
    assert score_quality(docs_df, model).first().score == 0.5
    assert (
        score_quality(empty_df, model).isEmpty()
        and drop_toxic(empty_df, chain, "insult").isEmpty()
    )
