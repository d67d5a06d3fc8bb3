"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the spans of ``span_features``.

A text is segmented into typed entities of bounded length and single non-entity tokens. A segmentation's score is the
sum of its entities' feature weights and the transition weights between adjacent segments, so boundaries and types are
predicted jointly. Label 0 is "outside"; outside segments and outside-to-outside transitions score zero.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docketry.llm.span_features import FEATURE_BITS, MAX_SPAN_TOKENS, Tokens
from docketry.llm.words import TextBatch

BATCH_EXAMPLES = 100
LEARNING_RATE = 0.5


class Span(NamedTuple):
    """An entity covering the code points ``[start, end)``."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: list[Span]


class Segment(NamedTuple):
    """A candidate entity covering the tokens ``[first, stop)``, with its label and score."""

    first: int
    stop: int
    label: int
    score: float


@dataclass(frozen=True)
class SpanModel:
    """A trained CRF. ``weights`` has one row per entry in ``features`` and one column per entity type in ``kinds``."""

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: TextBatch, penalty: float = 0.0) -> list[list[Span]]:
        """Return the entities in each text's best segmentation, subtracting ``penalty`` from every entity's score."""
        tokens = Tokens(texts)
        by_text = groupby(
            sorted(self._contenders(tokens, penalty)),
            lambda segment: tokens.owners[segment.first],
        )
        decoded = [
            segment
            for _, group in by_text
            for segment in viterbi_decode(list(group), self.transitions.tolist())
        ]
        first_tokens, stop_tokens, labels = (
            np.array([segment[:3] for segment in decoded], int).reshape(-1, 3).T
        )
        text_ids = tokens.owners[first_tokens]
        starts, ends = texts.code_points(
            text_ids,
            np.stack([tokens.starts[first_tokens], tokens.ends[stop_tokens - 1]]),
        ).tolist()
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_id, label, start, end in zip(text_ids, labels, starts, ends):
            spans[text_id].append(Span(self.kinds[label - 1], start, end))
        return spans

    def _contenders(self, tokens: Tokens, penalty: float) -> list[Segment]:
        """Score candidate segments, pruning those that cannot beat the outside label even with the best transitions."""
        feature_to_row = np.zeros(1 << FEATURE_BITS, np.int32)
        feature_to_row[self.features] = np.arange(1, len(self.features) + 1)
        weights = np.pad(self.weights, ((1, 0), (0, 0)))
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0)[1:] + (
            transitions - transitions[:1]
        ).max(axis=1)[1:]
        segments = []
        for spans in tokens.candidates():
            scores = (
                sum(
                    weights.take(feature_to_row[feature], axis=0)
                    for feature in spans.features.T
                )
                - penalty
            )
            idx, kind = np.nonzero(scores + max_gain > 0)
            columns = (
                spans.firsts[idx],
                spans.firsts[idx] + spans.lengths[idx],
                kind + 1,
                scores[idx, kind],
            )
            segments += map(Segment, *(column.tolist() for column in columns))
        return segments


def viterbi_decode(
    segments: list[Segment], transitions: Sequence[Sequence[float]]
) -> list[Segment]:
    """Return the best path through one text's segments, given sorted by first token. Uncovered tokens are outside."""
    backpointers: list[int] = []
    pending: list[tuple[int, float, int]] = []
    paths_by_stop: dict[int, list[tuple[float, int]]] = {}
    best_outside = (0.0, -1)
    for idx, (first, stop, label, score) in enumerate(segments):
        while pending and pending[0][0] < first:
            best_outside = max(best_outside, heapq.heappop(pending)[1:])
        adjacent = (
            (total + transitions[segments[last].label][label], last)
            for total, last in paths_by_stop.get(first, ())
        )
        total, prev_idx = max(
            [(best_outside[0] + transitions[0][label], best_outside[1]), *adjacent]
        )
        backpointers.append(prev_idx)
        paths_by_stop.setdefault(stop, []).append((total + score, idx))
        heapq.heappush(pending, (stop, total + score + transitions[label][0], idx))
    path, (_, idx) = [], max([best_outside, *(entry[1:] for entry in pending)])
    while idx >= 0:
        path.append(segments[idx])
        idx = backpointers[idx]
    return path[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment and the expected count of each transition.

    ``scores`` is indexed by first token, length - 1, example and label. Texts begin and end in the outside state.
    """
    n_tokens, max_length, n_examples, n_labels = scores.shape
    exp_transitions = np.exp(transitions)

    def log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        log_max = log_values.max(axis=-1, keepdims=True)
        return (
            np.log(np.einsum("el,lm", np.exp(log_values - log_max), matrix)) + log_max
        )

    alpha_end, beta_end = np.full(
        (2, n_tokens + max_length, n_examples, n_labels), -np.inf
    )
    alpha_start, beta_start = np.empty((2, n_tokens, n_examples, n_labels))
    alpha_end[0, :, 0], beta_end[n_tokens] = 0, transitions[:, 0]
    for token in range(n_tokens):
        alpha_start[token] = log_matmul(alpha_end[token], exp_transitions)
        stops = slice(token + 1, token + 1 + max_length)
        alpha_end[stops] = np.logaddexp(
            alpha_end[stops], alpha_start[token] + scores[token]
        )
    beta_segment = np.empty_like(scores)
    for token in reversed(range(n_tokens)):
        beta_segment[token] = (
            scores[token] + beta_end[token + 1 : token + 1 + max_length]
        )
        beta_start[token] = np.logaddexp.reduce(beta_segment[token])
        beta_end[token] = log_matmul(beta_start[token], exp_transitions.T)
    log_z = beta_end[0, :, :1]
    transition_log_probs = (
        (alpha_end[:n_tokens] - log_z)[..., None] + transitions + beta_start[:, :, None]
    )
    return np.exp((alpha_start - log_z)[:, None] + beta_segment), np.exp(
        transition_log_probs
    ).sum(axis=(0, 1))


class _LatticeBatch:
    """A batch of examples as a segment lattice. Annotated spans that are not candidates are treated as outside."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]) -> None:
        texts = TextBatch(pa.array([example.text for example in examples], pa.string()))
        tokens = Tokens(texts)
        blocks = [
            (spans.firsts, spans.lengths, spans.features)
            for spans in tokens.candidates()
        ]
        first_tokens, lengths, self.features = (
            map(np.concatenate, zip(*blocks)) if blocks else np.empty((3, 0), int)
        )
        text_ids = tokens.owners[first_tokens]
        self.places = (first_tokens - tokens.offsets[text_ids], lengths - 1, text_ids)
        self.shape = (
            np.diff(tokens.offsets).max() + 1,
            MAX_SPAN_TOKENS,
            len(examples),
            len(kinds) + 1,
        )

        gold_labels = {
            (text_id, start, end): kinds.index(kind) + 1
            for text_id, example in enumerate(examples)
            for kind, start, end in example.spans
        }
        bounds = texts.code_points(
            text_ids,
            np.stack(
                [tokens.starts[first_tokens], tokens.ends[first_tokens + lengths - 1]]
            ),
        )
        self.labels = np.array(
            [
                gold_labels.get(key, 0)
                for key in zip(text_ids.tolist(), *bounds.tolist())
            ],
            int,
        )
        is_entity = self.labels > 0
        (first, length_idx, text_id), label = (
            idx[is_entity] for idx in self.places
        ), self.labels[is_entity]
        from_labels, to_labels = np.zeros((2, self.shape[0], len(examples)), int)
        to_labels[first, text_id], from_labels[first + length_idx + 1, text_id] = (
            label,
            label,
        )
        self.transitions = np.zeros((len(kinds) + 1,) * 2)
        np.add.at(self.transitions, (from_labels, to_labels), 1)

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts for each (candidate, entity type) pair and for each transition."""
        scores = np.full(self.shape, -np.inf)
        scores[:, 0, :, 0] = 0
        scores[(*self.places, slice(1, None))] = weights[self.features].sum(axis=1)
        marginals, expected_transitions = forward_backward(scores, transitions)
        transition_grads = expected_transitions - self.transitions
        transition_grads[0, 0] = 0
        return (marginals[self.places] - np.eye(self.shape[-1])[self.labels])[
            :, 1:
        ], transition_grads


def fit_span_model(examples: Sequence[Example], epochs: int = 3) -> SpanModel:
    """Maximise the likelihood of the annotated segmentations with AdaGrad. Examples should be about a sentence long."""
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    batches = [
        _LatticeBatch(examples[i : i + BATCH_EXAMPLES], kinds)
        for i in range(0, len(examples), BATCH_EXAMPLES)
    ]
    weights, weight_sum_sq = np.zeros((2, 1 << FEATURE_BITS, len(kinds)), np.float32)
    transitions, transition_sum_sq = np.zeros((2, len(kinds) + 1, len(kinds) + 1))
    for batch in [batch for batch in batches if len(batch.labels)] * epochs:
        span_grads, transition_grads = batch.gradients(weights, transitions)
        active_features, inverse = np.unique(batch.features, return_inverse=True)
        weight_grads = np.zeros((len(active_features), len(kinds)))
        for kind, errors in enumerate(span_grads.T):
            weight_grads[:, kind] = np.bincount(
                inverse.ravel(), np.repeat(errors, batch.features.shape[1])
            )
        weight_sum_sq[active_features] += weight_grads**2
        weights[active_features] -= (
            LEARNING_RATE * weight_grads / np.sqrt(1 + weight_sum_sq[active_features])
        )
        transition_sum_sq += transition_grads**2
        transitions -= LEARNING_RATE * transition_grads / np.sqrt(1 + transition_sum_sq)
    nonzero_features = np.flatnonzero(weights.any(axis=1))
    return SpanModel(
        kinds, nonzero_features.astype(np.int32), weights[nonzero_features], transitions
    )
