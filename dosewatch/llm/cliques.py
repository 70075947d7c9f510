"""Cliques of vectors that are guaranteed to be similar without pairwise comparison.

Angular distance obeys the triangle inequality, so all vectors within half the threshold angle of a
centre match each other. The n * n edges among n near duplicates follow from n cosine similarities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from dosewatch.llm.vectors import l2_normalize

NO_CLIQUE = -1

_SEEDS = 1024
_MIN_SAMPLED_MEMBERS = 16
# Margin that keeps pairs on opposite boundaries of a clique above the threshold despite rounding.
_BOUNDARY_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique `centres` and the minimum cosine similarity to a centre required for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, rng: np.random.Generator
    ) -> Cliques:
        """Fit a clique to each dense cluster in a sample of unit vectors.

        The choice of centres does not affect correctness.
        """
        min_cosine = math.sqrt((1 + threshold) / 2) + _BOUNDARY_EPSILON
        centres = [sample[:0]]
        is_unassigned = np.ones(len(sample), bool)
        for seed_idx in rng.permutation(len(sample))[:_SEEDS]:
            if not is_unassigned[seed_idx]:
                continue
            neighbours = sample[
                is_unassigned & (sample @ sample[seed_idx] >= threshold)
            ]
            if len(neighbours) >= _MIN_SAMPLED_MEMBERS:
                centre = l2_normalize(neighbours.mean(axis=0, keepdims=True))
                is_member = is_unassigned & (sample @ centre[0] >= min_cosine)
                if is_member.sum() >= _MIN_SAMPLED_MEMBERS:
                    centres.append(centre)
                    is_unassigned &= ~is_member
        return cls(np.concatenate(centres), min_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first clique containing each unit vector, or `NO_CLIQUE`."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLIQUE)
        is_member = vectors @ self.centres.T >= self.min_cosine
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_CLIQUE)

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Return the sample with each clique's members replaced by its centre."""
        return np.concatenate([sample[self.of(sample) == NO_CLIQUE], self.centres])
