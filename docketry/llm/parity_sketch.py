"""Parity sketches of shingle sets, and the blocking keys that similar sets are guaranteed to share.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets cancel out when their sketches
are XORed, so the sketches' Hamming distance is at most the size of the sets' symmetric difference
(Mitzenmacher, Pagh and Pham, 2014). At Jaccard similarity ``t``, that size is at most ``(a + b) (1 - t) / (1 + t)``.

The full sketch has 2**64 bits to avoid collisions between unrelated sets at any corpus size. It is stored in two
reduced forms, both linear under XOR:

* *Blocks.* The sketch is split into more blocks than two similar sets can differ in, and each block is encoded as the
  XOR of the positions of its set bits. By the pigeonhole principle, similar sets have a block in common.
* *Folded bits.* The sketch is folded to a few bits per shingle, to compute a pair's Hamming distance cheaply.

Sets of up to ``2**band`` shingles form a size band, which has its own number of blocks. A pair is matched in the band
of its larger set, so a set is also sketched for the higher bands in which it may have a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    lit,
    sequence,
    size,
    transform,
    when,
)

from docketry.llm.packs import to_record_array
from docketry.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

# ``sketch`` distinguishes sketches with the same id. ``need`` is the minimum number of the sketch's keys that a
# matching set must share. ``shared`` flags a key that is already known to occur in another set.
BLOCK_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("sketch", "<i2"),
        ("need", "<i4"),
        ("shared", "?"),
    ]
)

MIN_BAND = 6
# Finer blocks are cheap for small sets, and prevent shared boilerplate from making them all candidates.
SPARE_BLOCKS = 64
BITS_PER_SHINGLE = 4


def size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], MIN_BAND).astype(np.int64)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as an integer percentage, so that all bounds use exact integer arithmetic."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                "the similarity threshold must be above 0 and at most 100 percent"
            )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent

    def most_differences(self, total_size: np.ndarray) -> np.ndarray:
        return total_size * (100 - self.percent) // (100 + self.percent)

    def largest_total(self, intersection_size: Column) -> Column:
        """Return the largest sum of sizes at which two sets with this intersection size meet the threshold."""
        return call_function(
            "div", intersection_size * (100 + self.percent), lit(self.percent)
        )

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Check whether two sets with this symmetric difference size and sum of sizes meet the threshold."""
        return diff_size.cast("long") * (100 + self.percent) <= total_size.cast(
            "long"
        ) * (100 - self.percent)


def block_keys(
    sets: RaggedArray, doc_ids: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return ``BLOCK_DTYPE`` records for every non-empty set, in each band where it could have a match."""
    min_bands = size_band(sets.sizes)
    max_bands = size_band(threshold.largest_partner(sets.sizes))
    tags = (sets.reduce(np.add) << np.uint64(6)).astype(np.int16)
    records = [np.empty(0, BLOCK_DTYPE)]
    for band_offset in range((max_bands - min_bands).max(initial=0) + 1):
        eligible = np.flatnonzero(
            (min_bands + band_offset <= max_bands) & (sets.sizes > 0)
        )
        sizes = sets.sizes[eligible]
        bands = min_bands[eligible] + band_offset
        eligible_sets = RaggedArray(
            sets.values[concat_ranges(sets.offsets[eligible], sizes)],
            sizes_to_offsets(sizes),
        )
        keys, set_idx, min_shared = _compute_blocks(eligible_sets, bands, threshold)
        sketch_ids = tags[eligible] + bands
        records.append(
            to_record_array(
                BLOCK_DTYPE,
                keys,
                doc_ids[eligible][set_idx],
                sketch_ids[set_idx],
                min_shared[set_idx],
                False,
            )
        )
    return np.concatenate(records)


def _compute_blocks(
    sets: RaggedArray, bands: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block keys, each key's set index, and the number of keys a match must share with each set."""
    max_sizes = 1 << bands
    max_diffs = threshold.most_differences(
        sets.sizes + np.minimum(max_sizes, threshold.largest_partner(sets.sizes))
    )
    block_counts = threshold.most_differences(2 * max_sizes) * 7 // 4 + SPARE_BLOCKS

    # The sets are sorted, so the bits of one block are adjacent.
    shift, set_idx = np.uint64(32), sets.owners
    blocks = (sets.values >> shift) * block_counts.astype(np.uint64)[set_idx] >> shift
    block_starts = run_starts(blocks, set_idx)
    nonempty = RaggedArray(
        blocks[block_starts], np.searchsorted(block_starts, sets.offsets)
    )
    digests = [np.bitwise_xor.reduceat(sets.values, block_starts)]
    set_idx_chunks = [set_idx[block_starts]]

    # Empty blocks match nearly everything, so emit them only when all of a set's non-empty blocks could differ.
    for i in np.flatnonzero(nonempty.sizes <= max_diffs):
        occupied = nonempty.values[nonempty.offsets[i] : nonempty.offsets[i + 1]]
        min_blocks = max_diffs[i] + 1
        digests.append(
            np.setdiff1d(np.arange(min_blocks, dtype=np.uint64), occupied)[
                : min_blocks - len(occupied)
            ]
        )
        set_idx_chunks.append(np.full(min_blocks - len(occupied), i))

    set_idx = np.concatenate(set_idx_chunks)
    keys = splitmix64(np.concatenate(digests) ^ splitmix64(bands)[set_idx])
    return keys.view(np.int64), set_idx, np.maximum(nonempty.sizes - max_diffs, 1)


def fold_sketches(sets: RaggedArray) -> RaggedArray:
    """Fold each set's sketch to ``BITS_PER_SHINGLE`` times its band's maximum size, packed into 64-bit words."""
    lengths = (BITS_PER_SHINGLE << size_band(sets.sizes)) // 64
    offsets = sizes_to_offsets(lengths)
    set_idx = sets.owners
    words = np.zeros(offsets[-1], np.uint64)
    word_idx = (
        offsets[set_idx]
        + (sets.values >> np.uint64(6)).astype(np.int64) % lengths[set_idx]
    )
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (sets.values & np.uint64(63)))
    return RaggedArray(words, offsets)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the distance between two sketches from ``fold_sketches``, folding the longer to the shorter's length."""

    def fold_and_compare(shorter: Column, longer: Column) -> Column:
        def count_differing_bits(word: Column, index: Column) -> Column:
            fold_indices = sequence(index, size(longer) - 1, size(shorter))
            return bit_count(
                aggregate(fold_indices, word, lambda acc, i: acc.bitwiseXOR(longer[i]))
            )

        return aggregate(
            transform(shorter, count_differing_bits),
            lit(0),
            lambda acc, count: acc + count,
        )

    return when(size(left) <= size(right), fold_and_compare(left, right)).otherwise(
        fold_and_compare(right, left)
    )
