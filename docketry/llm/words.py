"""Vectorised tokenisation and hashing of text batches within a task, without creating a Python object per word.

Words and word sequences are represented by 64-bit hashes, with a pairwise collision probability of 2**-64.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    uppercase = string.ascii_uppercase.encode()
    return bytes.maketrans(
        uppercase + separators, uppercase.lower() + b" " * len(separators)
    )


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITE_SPACE_SPLIT_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    bits = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of ``text`` plus one row, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            [*run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Apply ``chunk_batches`` to a single array of texts."""
    return (
        chunk["text"]
        for chunk in chunk_batches([pa.record_batch({"text": texts})], max_bytes)
    )


@dataclass(frozen=True)
class RaggedArray:
    """One list per text, stored contiguously: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each list with ``operation``, returning zero for empty lists."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), self.values.dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty]
        )
        return result

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        unique_idx = run_starts(values, self.owners)
        return RaggedArray(
            values[unique_idx], np.searchsorted(unique_idx, self.offsets)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the hashes to an Arrow list array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class Words(RaggedArray):
    """The word hashes of each text, with each word's start and end byte offsets in ``TextBatch.data``."""

    starts: np.ndarray
    ends: np.ndarray

    def shingles(self, width: int) -> RaggedArray:
        """Hash every ``width`` consecutive words, in order. A shorter text yields one shingle, or none if empty."""
        sizes = self.sizes
        padded_offsets = sizes_to_offsets(sizes + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], sizes)] = self.values
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for lag in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[lag : lag + len(hashes)]
        counts = np.maximum(sizes - width + 1, sizes > 0)
        return RaggedArray(
            splitmix64(hashes[concat_ranges(padded_offsets[:-1], counts)]),
            sizes_to_offsets(counts),
        )


class TextBatch:
    """A batch of texts in one UTF-8 buffer, with a newline before and after each. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that eight-byte reads of the last word stay in bounds.
        self.data = b"\n".join([b"", *encoded, b" " * 8])
        self.offsets = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes | None = None) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, split_table: bytes = WHITE_SPACE_SPLIT_TABLE) -> Words:
        normalized = self.translated(split_table)
        in_word = normalized != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            _hash_words(normalized, starts, ends - starts),
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
        )

    def code_points(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of their texts."""
        continuations = np.flatnonzero(self.translated() >> 6 == 0b10)
        starts = self.offsets[text_ids]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in eight-byte blocks, mixing each block with the number of bytes remaining in the word."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    hashes[long_words] += RaggedArray(
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
        sizes_to_offsets(n_extra_blocks),
    ).reduce(np.add)
    return hashes
