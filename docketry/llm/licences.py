"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

Texts and templates are normalised the same way, ignoring ASCII case, punctuation, line breaks and common spelling
variants. A licence is usually a small part of a document, so matching operates on passages. A passage is a
contiguous span whose first and last bigrams occur in a template; those in between need not. A passage of ``n``
bigrams can only reach coefficient ``t`` against templates of ``n t / (2 - t)`` to ``n (2 - t) / t`` bigrams, so
all other templates are skipped. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrow_udf,
    lit,
    sort_array,
    struct,
    transform,
)

from docketry.llm.corpus import read_corpus, text_or_empty
from docketry.llm.licence_templates import TEMPLATES, TERMS, Template
from docketry.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TextBatch,
    Words,
    run_starts,
    splitmix64,
    chunk_texts,
)

# Maximum gap allowed within a passage, for inserted text such as a copyright holder's name.
MAX_GAP_WORDS = 12
# Templates with fewer bigrams than this must match in full, since a single word can identify the licence.
NOTICE_BIGRAMS = 16

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
    "v": "version",
}
_MATCH_SCHEMA = "licence string, terms string, dice double, start long, end long"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive licence, its matching span and a list of all detected licences."""
    precedence = lit(list(TERMS))
    ranked_matches = transform(
        "matches",
        lambda match: struct(
            array_position(precedence, match.terms), match.alias("match")
        ),
    )
    licence_names = array_join(
        sort_array(array_distinct("matches.licence")), ","
    ).alias("licences")
    scanned = scan_licences(read_corpus(spark, data_dir)).withColumn(
        "strictest", array_max(ranked_matches)["match"]
    )
    return scanned.select("doc_id", "strictest.*", licence_names)


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.85
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of (``licence``, ``terms``, ``dice``, ``start``, ``end``).

    Matches are ordered by position and do not overlap. Offsets are in code points, with exclusive ends. When
    passages overlap, the one with the highest count of shared minus unshared bigrams is kept. Ties between templates
    go to the first listed. A null or empty text has no matches, and null IDs are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    matcher = _TemplateMatcher(templates, min_dice)

    @arrow_udf(f"array<struct<{_MATCH_SCHEMA}>>")
    def match_licences_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                doc_matches
                for chunk in chunk_texts(texts)
                for doc_matches in matcher.scan(chunk)
            ],
            pa.list_(_ARROW_MATCH_TYPE),
        )

    return docs.select("doc_id", match_licences_udf(text_or_empty()).alias("matches"))


def _bigrams(texts: TextBatch) -> tuple[Words, np.ndarray]:
    """Return the normalised words and the hash of the bigram starting at each word (0 for a text's last word)."""
    words = texts.words(PUNCTUATION_SPLIT_TABLE)
    hashes = words.values.copy()
    spelling_hashes = (
        TextBatch(
            pa.array(
                [
                    f"{variant} {canonical}"
                    for variant, canonical in _SPELLING_VARIANTS.items()
                ]
            )
        )
        .words()
        .values
    )
    for variant, canonical in spelling_hashes.reshape(-1, 2):
        hashes[hashes == variant] = canonical
    bigrams = splitmix64(hashes) + np.roll(hashes, -1)
    bigrams[words.offsets[1:][words.sizes > 0] - 1] = 0
    return words, bigrams


class _Passage(NamedTuple):
    merit: int
    dice: float
    first: int
    stop: int
    template: int


class _TemplateMatcher:
    """Matches passages using an inverted index from bigrams to templates, sorted by ascending template size."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        words, bigrams = _bigrams(
            TextBatch(pa.array([template.text for template in templates], pa.string()))
        )
        bigram_sets = [
            set(template_bigrams.tolist()) - {0}
            for template_bigrams in np.split(bigrams, words.offsets[1:])[:-1]
        ]
        self._given = sorted(
            range(len(bigram_sets)), key=lambda index: len(bigram_sets[index])
        )
        self._sizes = [len(bigram_sets[index]) for index in self._given]
        self._names = [(template.licence, template.terms) for template in templates]
        self._min_dice = min_dice
        self._most_words = int(words.sizes.max(initial=0))
        self._having: dict[int, list[int]] = defaultdict(list)
        for rank, index in enumerate(self._given):
            for bigram in bigram_sets[index]:
                self._having[bigram].append(rank)

    def scan(self, column: pa.Array) -> list[list[tuple]]:
        texts = TextBatch(column)
        words, bigrams = _bigrams(texts)
        covered = np.zeros(len(bigrams), bool)
        selected = []
        for passage in sorted(
            self._passages(bigrams, self._runs(texts, words, bigrams)), reverse=True
        ):
            if not covered[passage.first : passage.stop].any():
                covered[passage.first : passage.stop] = True
                selected.append(passage)
        selected.sort(key=lambda passage: passage.first)

        first_words, last_words = (
            np.array([(passage.first, passage.stop) for passage in selected], int)
            .reshape(-1, 2)
            .T
        )
        doc_indices = np.searchsorted(words.offsets, first_words, "right") - 1
        starts, ends = texts.code_points(
            doc_indices, np.stack([words.starts[first_words], words.ends[last_words]])
        ).tolist()
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for passage, doc_index, start, end in zip(selected, doc_indices, starts, ends):
            matches[doc_index].append(
                (*self._names[passage.template], passage.dice, start, end)
            )
        return matches

    def _runs(
        self, texts: TextBatch, words: Words, bigrams: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return runs of consecutive template bigrams. Those crossing a line or sentence boundary form separate runs."""
        hit_indices = np.flatnonzero(
            pd.Index(list(self._having), np.uint64).get_indexer(bigrams) >= 0
        )
        data = texts.translated()
        word_ends = words.ends[hit_indices]
        next_starts = words.starts[hit_indices + 1]
        crosses_boundary = (data[word_ends] == ord("\n")) | (
            next_starts - word_ends > 1
        ) & (data[word_ends] != ord(","))
        run_offsets = run_starts(
            hit_indices - np.arange(len(hit_indices)), crosses_boundary
        )
        run_lengths = np.diff(run_offsets, append=len(hit_indices))
        return list(
            zip(
                hit_indices[run_offsets].tolist(),
                (hit_indices[run_offsets] + run_lengths).tolist(),
            )
        )

    def _passages(
        self, bigrams: np.ndarray, runs: list[tuple[int, int]]
    ) -> Iterator[_Passage]:
        """Yield every passage that spans one or more complete runs and matches a template."""
        max_size_ratio = (2 - self._min_dice) / self._min_dice + 1e-9
        for first_run, (passage_start, _) in enumerate(runs):
            seen: set[int] = set()
            overlap_counts: Counter[int] = Counter()
            previous_stop = passage_start
            for last_run in range(first_run, len(runs)):
                start, stop = runs[last_run]
                if (
                    start - previous_stop > MAX_GAP_WORDS + 1
                    or stop - passage_start > max_size_ratio * self._most_words
                ):
                    break
                new_bigrams = set(bigrams[previous_stop:stop].tolist()) - seen
                if 0 in new_bigrams:
                    break
                seen |= new_bigrams
                previous_stop, size = stop, len(seen)
                candidate_ranks = range(
                    bisect_left(self._sizes, size / max_size_ratio),
                    bisect_right(self._sizes, size * max_size_ratio),
                )
                for bigram in new_bigrams:
                    ranks = self._having.get(bigram, ())
                    overlap_counts.update(
                        ranks[bisect_left(ranks, candidate_ranks.start) :]
                    )
                if new_bigrams:
                    yield from self._best(
                        overlap_counts, candidate_ranks, size, passage_start, stop
                    )

    def _best(
        self,
        overlap_counts: Counter,
        candidate_ranks: range,
        size: int,
        start: int,
        stop: int,
    ) -> Iterator[_Passage]:
        scores = (
            (
                2 * count / (size + self._sizes[rank]),
                -self._given[rank],
                3 * count - size - self._sizes[rank],
            )
            for rank, count in overlap_counts.items()
            if rank in candidate_ranks
            and (count == self._sizes[rank] or self._sizes[rank] >= NOTICE_BIGRAMS)
        )
        dice, negated_index, net_overlap = max(scores, default=(0, 0, 0))
        if dice >= self._min_dice:
            yield _Passage(net_overlap, dice, start, stop, -negated_index)
