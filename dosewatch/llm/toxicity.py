"""Toxicity scores from a chain of linear classifiers (Read et al., "Classifier chains", 2009).

Categories are predicted in sequence, and each logistic model takes the probabilities of the
preceding categories as extra inputs. Training uses out-of-fold probabilities for these inputs, so
later models weight them according to how well they generalize to unseen text.

Word weights are non-negative, and scores are not normalized by text length. An insult therefore
contributes the same amount in a long document, and cannot be diluted by benign words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.llm.arrays import run_bounds
from dosewatch.llm.features import (
    SparseBinaryMatrix,
    encode_binary_labels,
    to_dense_weights,
    map_texts,
    sigmoid,
    sample_training_data,
    word_features,
)
from dosewatch.llm.tables import unique_column_name
from dosewatch.sources.scratch import materialize_with_size

# Minimum G-statistic for a feature to be selected (a p-value of 1 in 10,000).
_MIN_EVIDENCE = 15.0
_L1, _L2 = 0.1, 0.05
_SWEEPS = 20
_SELECTION_ROUNDS = 3
_CONFIDENT_LOGIT = 2.0


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model for a single category.

    `weights` holds the coefficients of the selected `features`, and `earlier` holds the
    coefficients of the preceding categories' probabilities.
    """

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    @cached_property
    def dense(self) -> np.ndarray:
        return to_dense_weights(self.features, self.weights)


@dataclass(frozen=True)
class ClassifierChain:
    """One logistic model per category, in prediction order."""

    links: dict[str, LogisticModel]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        words, category_probs = word_features(texts), []
        for model in self.links.values():
            chain_term = sum(
                weight * probs for weight, probs in zip(model.earlier, category_probs)
            )
            category_probs.append(
                sigmoid(model.bias + words.row_sums(model.dense) + chain_term)
            )
        return category_probs


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    max_features: int = 768,
    max_rows: int = 16_000,
    max_bytes: int = 48 * 1024 * 1024,
    seed: int = 0,
) -> ClassifierChain:
    """Fit a chain on (`doc_id`, `text`) to predict the 0/1 `categories` of `labels`, in order.

    Fits on a seeded sample of distinct labelled texts, capped at `max_rows` and `max_bytes` total.
    Each model selects up to `max_features` separately per fold. A row with a null label is excluded
    for that category only. A category without a positive example gets probabilities near 0.
    """
    encoded_labels = encode_binary_labels(labels, list(categories))
    words, sample = sample_training_data(
        docs, encoded_labels, word_features, max_rows, max_bytes, seed
    )
    targets = np.array(sample["labels"].to_pylist()).reshape(-1, len(categories))
    fold_ids = sample["text_hash"].to_numpy() % folds
    models, _ = train_chain(words, targets, fold_ids, max_features)
    return ClassifierChain(dict(zip(categories, models)))


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return `doc_id` and one probability column per category for each (`doc_id`, `text`) row.

    Texts are never truncated. Null or empty texts have no word features and get the lowest
    scores. Duplicate rows and null ids are scored like any other row; other columns are ignored.
    """
    return _with_probabilities(docs.select("doc_id", "text"), chain)


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Drop rows of `docs` whose `category` score is at least `threshold`, keeping all columns."""
    id_col, hash_col = (
        unique_column_name(docs, name) for name in ("_doc", "_text_hash")
    )
    texts = docs.selectExpr(
        f"doc_id AS {id_col}", f"xxhash64(text) AS {hash_col}", "text"
    )
    scored = _with_probabilities(texts, chain)
    toxic_keys = materialize_with_size(
        scored.filter(scored[category] >= threshold).select(id_col, hash_col)
    )
    join_condition = F.expr(f"doc_id <=> {id_col} AND xxhash64(text) = {hash_col}")
    return docs.join(toxic_keys.for_join(), join_condition, "left_anti")


def train_chain(
    words: SparseBinaryMatrix,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    max_features: int,
) -> tuple[list[LogisticModel], np.ndarray]:
    """Return one fitted model per column of `targets`, and the out-of-fold probabilities.

    Target values are 1 (positive), 0 (negative) or -1 (unlabelled).
    """
    inverted_index = _InvertedIndex(words)
    models, oof_probs = [], np.zeros(targets.shape)
    for category_idx, target in enumerate(targets.T):
        previous_probs = oof_probs[:, :category_idx]
        for fold_id in np.unique(fold_ids):
            held_out = fold_ids == fold_id
            _, logits = _fit_logistic_model(
                inverted_index,
                previous_probs,
                np.where(held_out, -1, target),
                max_features,
            )
            oof_probs[held_out, category_idx] = sigmoid(logits[held_out])
        models.append(
            _fit_logistic_model(inverted_index, previous_probs, target, max_features)[0]
        )
    return models, oof_probs


class _InvertedIndex:
    """Mapping from features to texts: row j of `rows` lists the texts containing `features[j]`."""

    def __init__(self, words: SparseBinaryMatrix) -> None:
        packed_pairs = words.features.astype(np.int64) << 32
        packed_pairs |= np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(words.bounds)
        )
        packed_pairs.sort()
        rows, features = packed_pairs.view("<i4").reshape(-1, 2).T
        bounds = run_bounds(features)
        self.features = features[bounds[:-1]]
        self.rows = SparseBinaryMatrix(rows.copy(), bounds)

    def most_telling(self, target: np.ndarray, limit: int) -> np.ndarray:
        """Return indices of the top features overrepresented in positives, ranked by a G-test."""
        class_totals = np.array([(target == 1).sum(), (target == 0).sum()])
        doc_freqs = np.stack(
            [self.rows.row_sums(target == label) for label in (1, 0)], axis=1
        )
        candidates = np.flatnonzero(
            doc_freqs[:, 0] * class_totals[1] > doc_freqs[:, 1] * class_totals[0]
        )
        observed = np.stack(
            [doc_freqs[candidates], class_totals - doc_freqs[candidates]]
        )
        expected = (
            observed.sum(axis=2, keepdims=True)
            * class_totals
            / max(class_totals.sum(), 1)
        )
        ratios = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_stats = 2 * (observed * np.log(ratios)).sum(axis=(0, 2))
        top_indices = np.argsort(-g_stats, kind="stable")[:limit]
        return candidates[top_indices[g_stats[top_indices] >= _MIN_EVIDENCE]]


def _fit_logistic_model(
    inverted_index: _InvertedIndex,
    previous_probs: np.ndarray,
    target: np.ndarray,
    max_features: int,
) -> tuple[LogisticModel, np.ndarray]:
    """Fit a model for `target` and return it with its logits for all rows.

    Features are selected in rounds, each ignoring positives that are already confidently predicted.
    This stops ordinary words in a heavily duplicated toxic text from displacing rarer insults.
    """
    selected = np.empty(0, np.int64)
    selection_target = target
    for _ in range(_SELECTION_ROUNDS):
        candidates = inverted_index.most_telling(
            selection_target, max_features // _SELECTION_ROUNDS
        )
        added = candidates[~np.isin(candidates, selected)]
        if len(added) or not len(selected):
            selected = np.append(selected, added)
            model, logits = _descend(inverted_index, selected, previous_probs, target)
            selection_target = np.where(
                (target == 1) & (logits > _CONFIDENT_LOGIT), -1, target
            )
    return model, logits


def _descend(
    inverted_index: _InvertedIndex,
    selected: np.ndarray,
    previous_probs: np.ndarray,
    target: np.ndarray,
) -> tuple[LogisticModel, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent."""
    all_rows = slice(None)
    # Each coordinate is (row indices, input values, L1 penalty, lower bound on its weight).
    coordinates = [
        (all_rows, 1.0, _L1, -np.inf),
        *((all_rows, values, 0.0, -np.inf) for values in previous_probs.T),
        *(
            (inverted_index.rows.row(feature_idx), 1.0, _L1, 0.0)
            for feature_idx in selected
        ),
    ]
    weights = np.zeros(len(coordinates))
    logits = np.zeros(len(target))
    is_labelled = target >= 0
    for _ in range(_SWEEPS):
        for index, (rows, values, penalty, lower_bound) in enumerate(coordinates):
            probs = sigmoid(logits[rows])
            inputs = values * is_labelled[rows]
            gradient = (probs - target[rows]) @ inputs + _L2 * weights[index] + penalty
            curvature = (probs * (1 - probs)) @ inputs**2 + _L2
            step = max(
                min(-gradient / curvature, 1.0), -1.0, lower_bound - weights[index]
            )
            weights[index] += step
            logits[rows] += step * values
    bias, chain_weights, feature_weights = np.split(
        weights, [1, 1 + previous_probs.shape[1]]
    )
    return (
        LogisticModel(
            inverted_index.features[selected],
            feature_weights,
            chain_weights,
            float(bias[0]),
        ),
        logits,
    )


def _with_probabilities(texts: DataFrame, chain: ClassifierChain) -> DataFrame:
    score_schema = ", ".join(f"`{category}` double" for category in chain.links)
    return map_texts(texts, chain.probabilities, score_schema)
