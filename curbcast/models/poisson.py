"""Poisson regression of counts on zone history, pooled across zones of all sizes.

The expected count is the zone's base rate times a factor whose logarithm is linear in the
log ratios of recent counts to that rate, so it is positive by construction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, least, lit, log, sqrt

from curbcast.columns import COUNT_COL, CYCLICAL_FEATURES
from curbcast.session import materialize

# Smoothing constant added to each zone's level: one trip per hundred hours. It keeps the
# logarithms finite for zones with no trips.
MIN_RATE = 0.01
# Standard deviation of the prior on each coefficient. It matters only for small training sets.
PRIOR_STDDEV = 0.2
# Prior standard deviation for the intercept and flags, whose effects can be arbitrarily large.
WEAK_PRIOR_STDDEV = 100.0

_CALENDAR_INPUTS = (*CYCLICAL_FEATURES, "is_weekend")
_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 4.0
# The fit has converged when the next step would improve the log-likelihood by less than this.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class CountRegression:
    """Poisson model on calendar features, a `level`, `recent` counts or means, and 0/1 `flags`."""

    level: str
    recent: Sequence[str]
    flags: Sequence[str] = ()

    def fit(self, train_df: DataFrame) -> Column:
        """Fit the model and return the expected count as a Column; null if `train_df` is empty.

        Uses all rows and their actual counts, without sampling or clipping.
        """
        weak_prior_terms = [lit(1), *map(col, self.flags)]
        regularized_terms = self._terms()
        columns = [col(COUNT_COL), self._usual(), *weak_prior_terms, *regularized_terms]
        design_df = train_df.select(
            *(v.cast("double").alias(f"v{n}") for n, v in enumerate(columns))
        )
        design_df = materialize(design_df)
        if design_df.isEmpty():
            return lit(None).cast("double")
        prior_stddevs = np.repeat(
            [WEAK_PRIOR_STDDEV, PRIOR_STDDEV],
            [len(weak_prior_terms), len(regularized_terms)],
        )
        terms = zip(
            [*weak_prior_terms, *regularized_terms],
            _fit_coefficients(design_df, prior_stddevs**-2).tolist(),
            strict=True,
        )
        return self._usual() * exp(sum(term * coef for term, coef in terms))

    def _usual(self) -> Column:
        return col(self.level) + MIN_RATE

    def _ratios(self) -> list[Column]:
        base_rate = self._usual()
        pseudocount = least(base_rate, lit(0.5))
        return [
            log((col(name) + pseudocount) / (base_rate + pseudocount))
            for name in self.recent
        ]

    def _terms(self) -> list[Column]:
        # A single count is less informative in a low-volume zone. Each ratio therefore also gets
        # an interaction with a low-volume weight, so its fitted effect can vary with volume.
        base_rate = self._usual()
        log_ratios = self._ratios()
        low_volume_weight = 1 / sqrt(1 + base_rate)
        interactions = [ratio * low_volume_weight for ratio in log_ratios]
        return [
            log(base_rate),
            low_volume_weight,
            *log_ratios,
            *interactions,
            *map(col, _CALENDAR_INPUTS),
        ]


def _fit_coefficients(design_df: DataFrame, precisions: np.ndarray) -> np.ndarray:
    """Fit the coefficients using Newton's method with backtracking line search.

    MLlib's solver always takes the full step, which overflows given a few large demand spikes.
    """
    coefs = step = np.zeros(len(precisions))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = coefs + step
        loss, gradient, hessian = _compute_loss_and_derivatives(design_df, candidate)
        loss += precisions @ candidate**2 / 2
        if loss < best_loss:
            coefs = candidate
            best_loss = loss
            neg_gradient = -gradient - precisions * candidate
            step = np.linalg.solve(hessian + np.diag(precisions), neg_gradient)
            step /= max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
        else:
            step = step / 4
        if neg_gradient @ step < _TOLERANCE:
            break
    return coefs


def _compute_loss_and_derivatives(
    design_df: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the Poisson loss, gradient and Hessian as distributed sums over all rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns])
            count = values[0]
            base_rate = values[1]
            terms = values[2:]
            with np.errstate(over="ignore", invalid="ignore"):
                expected = base_rate * np.exp(coefs @ terms)
                loss = expected.sum() - coefs @ terms @ count
                parts = (
                    [loss],
                    terms @ (expected - count),
                    (terms * expected @ terms.T).ravel(),
                )
            sums = np.concatenate(parts)
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    totals_df = (
        design_df.mapInArrow(compute_partial_sums, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals_df.collect())])
    num_coefs = len(coefs)
    return (
        sums[0],
        sums[1 : num_coefs + 1],
        sums[num_coefs + 1 :].reshape(num_coefs, num_coefs),
    )
