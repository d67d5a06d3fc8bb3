"""Cumulative-link (proportional odds) regression, after McCullagh (1980), with sparse word weights.

All grades share one weight vector, which maps a text to a latent score. Ordered thresholds turn the score into
``P(grade above the k-th) = sigmoid(score - thresholds[k])``, so these probabilities are always monotonic in ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from docketry.llm.words import RaggedArray, sizes_to_offsets

BUCKET_BITS = 22
WORD_PENALTY = 0.4
STYLE_PENALTY = 0.3
STEPS_PER_ROUND = 120
# Maximum buckets added to the active set in each round. Starting small selects the most predictive words first.
NEW_BUCKETS_PER_ROUND = (8, 8, 16, 16, 32, 128, 1024, 8192)

_MIN_GAP = 0.01


@dataclass(frozen=True)
class Features:
    """Per-text features: a set of word hash ``buckets`` and one row of dense ``style`` values."""

    buckets: RaggedArray
    style: np.ndarray


@dataclass(frozen=True)
class OrdinalModel:
    """A model with thresholds between the ascending ``grades`` seen in training. Unlisted buckets have weight 0."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    word_weights: np.ndarray
    style_weights: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.word_weights
        word_scores = RaggedArray(
            weights[features.buckets.values].astype(float), features.buckets.offsets
        )
        return word_scores.reduce(np.add) + (features.style * self.style_weights).sum(
            axis=1
        )


def gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to each example's score and each threshold."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf, upper_cdf = (
        (1 + np.tanh((bounds[ranks + offset] - scores) / 2)) / 2 for offset in (0, 1)
    )
    gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 700))[ranks]
    lower_grad = np.bincount(ranks, lower_cdf + gap_term, len(bounds))
    upper_grad = np.bincount(ranks + 1, upper_cdf - 1 - gap_term, len(bounds))
    return 1 - lower_cdf - upper_cdf, (lower_grad + upper_grad)[1:-1]


def fit_ordinal(batches: Sequence[Features], ratings: np.ndarray) -> OrdinalModel:
    """Maximise the L1-penalised likelihood, given one rating per example. Requires at least one example.

    Each round adds the buckets whose gradient most exceeds their penalty, then refits all active weights.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    style = np.concatenate([batch.style for batch in batches])
    mean_style = style.mean(axis=0)
    optimizer = _OrdinalOptimizer(
        [batch.buckets for batch in batches], style - mean_style, ranks
    )

    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    model = optimizer.descend(
        OrdinalModel(
            grades, thresholds, np.empty(0, int), np.empty(0), np.zeros_like(mean_style)
        )
    )
    for max_new_buckets in NEW_BUCKETS_PER_ROUND:
        model = optimizer.descend(optimizer.widened(model, max_new_buckets))
    return replace(
        model, thresholds=model.thresholds + mean_style @ model.style_weights
    )


class _OrdinalOptimizer:
    def __init__(
        self, batches: list[RaggedArray], style: np.ndarray, ranks: np.ndarray
    ) -> None:
        self._batches = batches
        self._style = style
        self._ranks = ranks
        self._firsts = sizes_to_offsets([len(batch.sizes) for batch in batches])
        self._frequency = self._per_bucket(np.ones(len(ranks)))
        self._residuals = np.zeros(len(ranks))

    def _per_bucket(self, values: np.ndarray) -> np.ndarray:
        """For each bucket, sum ``values`` over the examples that contain it."""
        sums = np.zeros(1 << BUCKET_BITS, np.float32)
        for batch, batch_values in zip(
            self._batches, np.split(values.astype(np.float32), self._firsts[1:])
        ):
            np.add.at(sums, batch.values, np.repeat(batch_values, batch.sizes))
        return sums

    def _penalties(self, buckets: np.ndarray) -> np.ndarray:
        return WORD_PENALTY * self._frequency[buckets] ** 0.25

    def widened(self, model: OrdinalModel, max_new_buckets: int) -> OrdinalModel:
        is_active = model.word_weights != 0
        abs_grad = np.abs(self._per_bucket(self._residuals))
        abs_grad[model.buckets[is_active]] = 0
        eligible = np.flatnonzero(self._frequency > 1)
        eligible = eligible[abs_grad[eligible] > self._penalties(eligible)]
        selected = eligible[
            np.argsort(
                -abs_grad[eligible] / np.sqrt(self._frequency[eligible]), kind="stable"
            )[:max_new_buckets]
        ]
        weights = np.concatenate(
            [model.word_weights[is_active], np.zeros(len(selected))]
        )
        return replace(
            model,
            buckets=np.concatenate([model.buckets[is_active], selected]),
            word_weights=weights,
        )

    def _entries(self, buckets: np.ndarray) -> np.ndarray:
        """Return the sparse (COO) coordinates of each occurrence: its example index and its index in ``buckets``."""
        bucket_to_col = np.zeros(1 << BUCKET_BITS, np.int32)
        bucket_to_col[buckets] = np.arange(1, len(buckets) + 1)
        entries = []
        for batch, offset in zip(self._batches, self._firsts):
            hits = np.flatnonzero(bucket_to_col[batch.values])
            entries.append(
                [
                    offset + np.searchsorted(batch.offsets, hits, "right"),
                    bucket_to_col[batch.values[hits]],
                ]
            )
        return np.concatenate(entries, axis=1) - 1

    def descend(self, model: OrdinalModel) -> OrdinalModel:
        """Run proximal AdaGrad on the active weights, projecting the thresholds back into ascending order."""
        rows, cols = self._entries(model.buckets)
        params = [
            model.word_weights.copy(),
            model.style_weights.copy(),
            model.thresholds.copy(),
        ]
        word_weights, style_weights, thresholds = params
        grad_sq_sums = [np.full(len(param), 0.01) for param in params]
        penalties = [self._penalties(model.buckets), STYLE_PENALTY, 0]
        gaps = _MIN_GAP * np.arange(len(thresholds))
        for _ in range(STEPS_PER_ROUND):
            scores = np.bincount(
                rows, word_weights[cols], len(self._ranks)
            ) + np.einsum("ij,j", self._style, style_weights)
            self._residuals, threshold_grad = gradients(scores, thresholds, self._ranks)
            word_grad = np.bincount(cols, self._residuals[rows], len(word_weights))
            grads = [
                word_grad,
                np.einsum("i,ij", self._residuals, self._style),
                threshold_grad,
            ]
            for param, grad, grad_sq_sum, penalty in zip(
                params, grads, grad_sq_sums, penalties
            ):
                grad_sq_sum += grad**2
                updated = param - grad / np.sqrt(grad_sq_sum)
                param[:] = np.sign(updated) * np.maximum(
                    np.abs(updated) - penalty / np.sqrt(grad_sq_sum), 0
                )
            thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
        return replace(
            model,
            word_weights=word_weights,
            style_weights=style_weights,
            thresholds=thresholds,
        )
