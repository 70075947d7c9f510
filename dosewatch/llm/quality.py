"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and bigrams" (2012): each n-gram indicator is scaled by its
log-count ratio between the two classes. The hinge loss is minimised by dual coordinate descent
(Hsieh et al., 2008), and margins are calibrated to probabilities with a sigmoid fitted on held-out
rows (Platt, 1999).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosewatch.llm.features import (
    FEATURES,
    SparseBinaryMatrix,
    encode_binary_labels,
    to_dense_weights,
    map_texts,
    ngram_features,
    sigmoid,
    sample_training_data,
)

_MIN_TEXTS_PER_NGRAM = 2
_CALIBRATION_STRIDE = 5
_MAX_EPOCHS = 200
_TOLERANCE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Linear model: the log-odds of label 1 are `bias` plus the `weights` of a text's `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def dense(self) -> np.ndarray:
        return to_dense_weights(self.features, self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.bias + ngram_features(texts).row_sums(self.dense))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 0.1,
    max_rows: int = 12_000,
    max_bytes: int = 32 * 1024 * 1024,
    seed: int = 0,
) -> QualityModel:
    """Train a model on (`doc_id`, `text`) to predict the binary column `label` of `labels`.

    Fits on a seeded sample of distinct labelled texts, limited to `max_rows` rows and `max_bytes`
    in total; a fifth is held out for calibration. `cost` is the SVM's C parameter, which trades off
    hinge loss against regularisation. Null labels are ignored. With no labels, all texts score 0.5.
    """
    encoded_labels = encode_binary_labels(labels, [label])
    ngrams, sample = sample_training_data(
        docs, encoded_labels, ngram_features, max_rows, max_bytes, seed
    )
    is_positive = np.array(sample["labels"].to_pylist()).reshape(-1) == 1
    return train_model(ngrams, is_positive, cost, np.random.default_rng(seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each row of (`doc_id`, `text`).

    The score depends only on the text, which is not truncated. Null and empty texts are scored as
    having no n-grams. Duplicate rows and null ids are scored normally; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    return map_texts(texts, lambda batch: [model.scores(batch)], "score double")


def train_model(
    ngrams: SparseBinaryMatrix,
    is_positive: np.ndarray,
    cost: float,
    rng: np.random.Generator,
) -> QualityModel:
    class_order = np.argsort(is_positive, kind="stable")
    holdout_indices = class_order[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
    train_indices = np.setdiff1d(class_order, holdout_indices)
    rows = list(map(ngrams.row, train_indices))
    ratios = log_count_ratios(rows, is_positive[train_indices])
    rows = [row[ratios[row] != 0] for row in rows]
    weights, bias = dual_coordinate_descent(
        rows, ratios, np.where(is_positive[train_indices], 1, -1), cost, rng
    )
    weights *= ratios
    margins = np.array(
        [weights[ngrams.row(index)].sum() + bias for index in holdout_indices]
    )
    slope, intercept = _fit_sigmoid(margins, is_positive[holdout_indices])
    features = np.flatnonzero(weights).astype(np.int32)
    return QualityModel(
        features,
        (slope * weights[features]).astype(np.float32),
        slope * bias + intercept,
    )


def log_count_ratios(rows: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if it is rare."""
    counts = np.zeros((2, FEATURES), np.int32)
    for row, label in zip(rows, is_positive.astype(int)):
        counts[label, row] += 1
    frequent_features = np.flatnonzero(counts[0] + counts[1] >= _MIN_TEXTS_PER_NGRAM)
    smoothed = counts[:, frequent_features] + 1.0
    negative_freq, positive_freq = smoothed / smoothed.sum(axis=1, keepdims=True)
    return to_dense_weights(frequent_features, np.log(positive_freq / negative_freq))


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: np.ndarray,
    signs: np.ndarray,
    cost: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias that minimise half their squared norm plus `cost` times the hinge loss.

    Each row lists its feature indices, and feature j has value `values[j]` wherever it occurs. Uses
    shrinking: rows whose dual variable stays at a bound are skipped until the active set converges,
    then all rows are checked again.
    """
    weights = np.zeros(len(values))
    bias = 0.0
    duals = np.zeros(len(rows))
    active = all_indices = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for index in rng.permutation(active):
            row = rows[index]
            sign = signs[index]
            dual = duals[index]
            inputs = values[row]
            gradient = sign * (weights[row] @ inputs + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            next_active.append(index)
            duals[index] = min(max(dual - gradient / (inputs @ inputs + 1), 0), cost)
            weights[row] += (duals[index] - dual) * sign * inputs
            bias += (duals[index] - dual) * sign
        if max_violation <= _TOLERANCE and active is all_indices:
            break
        active = next_active if max_violation > _TOLERANCE else all_indices
    return weights, bias


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with damped Newton steps.

    A weak prior regularises the fit when there are few rows.
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([3.0, 0.0])
    for _ in range(50):
        probabilities = sigmoid(inputs @ params)
        gradient = inputs.T @ (probabilities - targets) + params - prior
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1, 2 * np.abs(step).max())
    return float(params[0]), float(params[1])
