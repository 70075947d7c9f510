"""Self-controlled case series (SCCS), a conditional Poisson model of event rates (Farrington, 1995).

Conditional on each patient's event count, it models how the events are distributed across that
patient's periods, so time-invariant confounders such as frailty cancel out. It is fitted with
Newton's method. Each iteration makes one pass over the patients and collects only model-sized
aggregates to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A record with more events than this is unlikely to be one person's, so it is sharply downweighted.
MAX_EVENTS = 100
# Precision of the normal prior on each log rate ratio, which keeps estimates for rare terms finite.
_PRIOR = 0.5
_MAX_STEPS = 50
_TOLERANCE = 1e-2


@dataclass(frozen=True)
class CaseSeriesFit:
    """Fitted log rate ratios, their standard errors, and pairwise residuals.

    `surprise[a, b]` is the standardised residual (observed minus expected events, in standard
    deviations) during joint exposure to a and b.
    """

    effects: np.ndarray
    errors: np.ndarray
    surprise: np.ndarray


def fit_case_series(
    patients: DataFrame, num_exposures: int, terms: list[tuple[int, int]]
) -> CaseSeriesFit:
    """Fit a rate ratio for each term: `(a, b)` for an interaction or `(a, a)` for a main effect.

    Each of a patient's `periods` holds the active exposure indices (`taken`), `days`, `events`
    and mean `time`. A time trend is also fitted.
    """
    effects = np.zeros(len(terms) + 1)
    for _ in range(_MAX_STEPS):
        gradient, information, excess, variance = _compute_likelihood_stats(
            patients, num_exposures, terms, effects
        )
        # Avoid `inv`: its threads can hang in a process that has forked to start Spark.
        covariance = np.linalg.pinv(
            information + _PRIOR * np.eye(len(effects)), hermitian=True
        )
        step = covariance @ (gradient - _PRIOR * effects)
        effects = effects + step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            std_errors = np.sqrt(covariance.diagonal())
            return CaseSeriesFit(
                effects[:-1], std_errors[:-1], excess / np.sqrt(variance + _PRIOR)
            )
    raise RuntimeError(
        f"The model of visit rates has not converged in {_MAX_STEPS} steps."
    )


def _compute_likelihood_stats(
    patients: DataFrame,
    num_exposures: int,
    terms: list[tuple[int, int]],
    effects: np.ndarray,
) -> list[np.ndarray]:
    """Return the log-likelihood gradient, information matrix, and per-pair event excess and variance."""
    shapes = [
        effects.shape,
        effects.shape * 2,
        (num_exposures, num_exposures),
        (num_exposures, num_exposures),
    ]
    exposure_a, exposure_b = np.array(terms).T

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient, information, excess, variance = stats = list(map(np.zeros, shapes))
        for batch in batches:
            period_offsets = np.append(0, np.cumsum(batch["periods"].value_lengths()))
            exposures, days, events, time = batch["periods"].flatten().flatten()
            exposure_offsets = np.append(0, np.cumsum(exposures.value_lengths()))
            exposures, days, events, time = map(
                np.asarray, (exposures.flatten(), days, events, time)
            )
            for start, end in pairwise(period_offsets):
                exposed = np.zeros((end - start, num_exposures))
                observed = events[start:end]
                row_indices = np.repeat(
                    np.arange(end - start), np.diff(exposure_offsets[start : end + 1])
                )
                exposed[
                    row_indices,
                    exposures[exposure_offsets[start] : exposure_offsets[end]],
                ] = 1
                design = np.column_stack(
                    [exposed[:, exposure_a] * exposed[:, exposure_b], time[start:end]]
                )
                active = np.flatnonzero(design.any(axis=0))
                design = design[:, active]
                weight = observed.sum() * min(1, MAX_EVENTS / observed.sum()) ** 3
                probs = days[start:end] * np.exp(design @ effects[active])
                probs /= probs.sum()
                residuals = weight * (observed / observed.sum() - probs)
                centred = design - probs @ design
                gradient[active] += residuals @ design
                information[np.ix_(active, active)] += (
                    weight * centred.T * probs @ centred
                )
                joint_probs = exposed.T * probs @ exposed
                excess += exposed.T * residuals @ exposed
                variance += weight * joint_probs * (1 - joint_probs)
        values = np.concatenate([stat.ravel() for stat in stats])
        yield pa.record_batch(
            {"place": np.flatnonzero(values), "value": values[values != 0]}
        )

    sizes = [np.prod(shape) for shape in shapes]
    totals = np.zeros(sum(sizes))
    partial_sums = patients.select("periods").mapInArrow(
        aggregate_partition, "place long, value double"
    )
    indices, values = map(
        np.asarray, partial_sums.groupBy("place").sum("value").toArrow().columns
    )
    totals[indices] = values
    return list(map(np.reshape, np.split(totals, np.cumsum(sizes)), shapes))
