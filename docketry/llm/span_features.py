"""Candidate span generation and hashed span-level features.

A token is an alphanumeric run, or several joined by single punctuation characters as in ``555-0142``. A token is an
*anchor* if it contains an uppercase letter, a digit or an ``@``. A candidate span has up to ``MAX_SPAN_TOKENS`` tokens
and begins and ends with an anchor.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from docketry.llm.words import PUNCTUATION_SPLIT_TABLE, TextBatch, splitmix64

MAX_SPAN_TOKENS = 6
FEATURE_BITS = 19
TOKENS_PER_BLOCK = 20_000

# Character class bit flags. Uppercase Latin-1 letters are detected by the second of their two UTF-8 bytes.
_CAPITAL, _DIGIT, _AT = 1, 2, 4
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "@",
    string.ascii_lowercase,
    ".",
    "-",
    "+",
    "/_()%'",
]
_CHAR_CLASS_LOOKUP = bytes(
    sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars)
    for code in range(128)
)
_CHAR_CLASS_LOOKUP += _CHAR_CLASS_LOOKUP[ord("a") : ord("b")] * 128
_IS_JOINER_BYTE = np.isin(np.arange(256), list(b".-@+/_)%'"))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Candidates:
    """Candidate spans, each with a first token index, a length in tokens and a row of feature indices."""

    firsts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class Tokens:
    """Tokens of a text batch. Text ``i`` starts at token ``offsets[i]``; ``starts`` and ``ends`` are byte offsets."""

    def __init__(self, texts: TextBatch) -> None:
        runs = texts.words(PUNCTUATION_SPLIT_TABLE)
        data = texts.translated()
        is_continuation = (runs.starts - np.roll(runs.ends, 1) == 1) & _IS_JOINER_BYTE[
            data[runs.starts - 1]
        ]
        first_runs = np.flatnonzero(~is_continuation)
        self.starts = runs.starts[first_runs]
        self.ends = runs.ends[np.roll(first_runs, -1) - 1]
        self.offsets = np.searchsorted(first_runs, runs.offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self._words = runs.values[first_runs]

        classes = texts.translated(_CHAR_CLASS_LOOKUP).copy()
        latin1_positions = np.flatnonzero(data == 0xC3)
        classes[latin1_positions[data[latin1_positions + 1] < 0x9F]] = _CAPITAL
        digit_positions = np.flatnonzero(classes == _DIGIT)
        n_digits = np.bincount(
            np.searchsorted(self.ends, digit_positions, "right"),
            minlength=len(first_runs),
        )
        self._digits_before = np.concatenate([[0], np.cumsum(n_digits)])

        # Include the leading "+" of a country code or "(" of an area code in the token.
        prev_byte = data[self.starts - 1]
        first_class = classes[self.starts]
        in_parens = (prev_byte == ord("(")) & (data[runs.ends[first_runs]] == ord(")"))
        self.starts -= (first_class == _DIGIT) & ((prev_byte == ord("+")) | in_parens)

        first_class = classes[self.starts]
        classes[self.starts] = 0
        tail_classes = np.bitwise_or.reduceat(
            classes, np.column_stack([self.starts, self.ends]).ravel()
        )[::2]
        self._classes = first_class | tail_classes
        sizes = self.ends - self.starts
        self._shapes = (
            np.where(n_digits > 0, _clip_lengths(sizes), 0) << 16
            | first_class.astype(np.int64) << 8
            | tail_classes
        )

        # Encode each gap as its first byte and its length, capped at 3. After a text's last token, the length is 0.
        gap_lengths = np.minimum(np.roll(self.starts, -1) - self.ends, 3)
        gap_lengths[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = 0
        self._gaps = gap_lengths << 8 | data[self.ends]

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidate spans in blocks of bounded size."""
        is_anchor = self._classes & (_CAPITAL | _DIGIT | _AT) > 0
        anchors = np.flatnonzero(is_anchor)
        for block_start in range(0, len(anchors), TOKENS_PER_BLOCK):
            first_tokens = anchors[block_start : block_start + TOKENS_PER_BLOCK]
            n_remaining = self.offsets[self.owners[first_tokens] + 1] - first_tokens
            shape_hash = self._shapes[first_tokens].astype(np.uint64)
            classes = self._classes[first_tokens]
            for length in range(1, MAX_SPAN_TOKENS + 1):
                last_tokens = first_tokens + np.minimum(length, n_remaining) - 1
                if length > 1:
                    shape_hash = shape_hash * _HASH_MULTIPLIER + (
                        self._shapes[last_tokens] << 16 | self._gaps[last_tokens - 1]
                    ).astype(np.uint64)
                    classes = classes | self._classes[last_tokens]
                valid = np.flatnonzero((n_remaining >= length) & is_anchor[last_tokens])
                features = self._features(
                    first_tokens[valid],
                    last_tokens[valid],
                    shape_hash[valid],
                    classes[valid],
                )
                yield Candidates(
                    first_tokens[valid], np.full(len(valid), length), features
                )

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        shape_hash: np.ndarray,
        classes: np.ndarray,
    ) -> np.ndarray:
        """Hash span features. ``shape_hash`` covers token shapes and gaps; ``classes`` is a character class bitmask."""
        text_start = self.offsets[self.owners[first]]
        text_end = self.offsets[self.owners[first] + 1]

        def get_context(values: np.ndarray, idx: np.ndarray) -> np.ndarray:
            return np.where(
                (idx >= text_start) & (idx < text_end), values.take(idx, mode="clip"), 0
            )

        length = last - first
        n_bytes = _clip_lengths(self.ends[last] - self.starts[first])
        n_digits = np.minimum(
            self._digits_before[last + 1] - self._digits_before[first], 24
        )
        first_shape = self._shapes[first]
        last_shape = self._shapes[last]
        templates = [
            (length,),
            (shape_hash,),
            (n_digits, classes),
            (n_bytes, classes, length > 0),
            (self._words[first], length > 0),
            (self._words[last], length > 0),
            (get_context(self._words, first - 1), n_digits > 0),
            (get_context(self._words, first - 1), get_context(self._words, first - 2)),
            (get_context(self._gaps, first - 1), first_shape),
            (
                get_context(self._gaps, first - 1),
                get_context(self._classes, first - 1),
                self._classes[first],
            ),
            (self._gaps[last], last_shape),
            (
                self._gaps[last],
                get_context(self._classes, last + 1),
                self._classes[last],
            ),
        ]
        features = np.empty((len(templates), len(first)), np.int32)
        for template_idx, parts in enumerate(templates):
            key = np.full(len(first), template_idx + 1, np.uint64)
            for part in parts:
                key = key * _HASH_MULTIPLIER + part.astype(np.uint64)
            features[template_idx] = splitmix64(key) >> np.uint64(64 - FEATURE_BITS)
        return features.T


def _clip_lengths(sizes: np.ndarray) -> np.ndarray:
    """Cap byte lengths at 20."""
    return np.minimum(sizes, 20)
