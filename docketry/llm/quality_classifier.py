"""Grade document quality with ordinal regression on hashed text features.

Hashed words and stems are binary features, so a few predictive words count regardless of document length. Style
features are the frequencies of character-class bigrams and the fraction of repeated word bigrams. The model (see
``ordinal``) is fitted on a bounded sample of rated documents and applied to all documents without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    struct,
    xxhash64,
)

from docketry.llm.corpus import (
    WORD,
    select_id_and_text,
    read_corpus,
    scratch_tables,
    text_or_empty,
)
from docketry.llm.ordinal import BUCKET_BITS, Features, OrdinalModel, fit_ordinal
from docketry.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    RaggedArray,
    TextBatch,
    Words,
    chunk_batches,
    splitmix64,
    chunk_texts,
)

MAX_EXAMPLES = 20_000
TOP_GRADE = 2
# Prefix length (at most 8 bytes) used as a word's stem, so that unseen word forms share a weight with related ones.
STEM_BYTES = 6

# Non-ASCII bytes are classed as lower-case letters, and any other unlisted byte as a symbol.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    "\n",
    ".,;:!?'\"()-",
]
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(code) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for code in range(128)
).ljust(256, b"\0")
_STYLE_SCALE = 32


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade from 0 to 2, and whether the top grade has probability at least 0.5."""
    docs = read_corpus(spark, data_dir)
    return fit_grader(
        docs, labels_to_ratings(read_corpus(spark, data_dir, "labels"))
    ).grade(docs, TOP_GRADE)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Derive a ``grade`` from two labels: one point for good quality and one for not being toxic."""
    return labels.select("doc_id", (col("quality") + 1 - col("toxic")).alias("grade"))


def fit_grader(
    docs: DataFrame, ratings: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> Grader:
    """Fit on at most ``max_examples`` rated documents, sampled by a hash of their ids.

    ``ratings`` has ``doc_id`` and a numeric ``grade``. Null grades and ratings of unknown documents are ignored.
    Examples are deduplicated by id, keeping the lowest grade and the lexicographically smallest text.
    """
    docs = select_id_and_text(docs)
    valid_ratings_df = (
        ratings.select("doc_id", "grade").dropna().join(docs, "doc_id", "left_semi")
    )
    min_grades_df = valid_ratings_df.groupBy("doc_id").agg(
        F.min("grade").cast("double").alias("grade")
    )
    with scratch_tables() as materialize:
        sample_df = broadcast(
            materialize(min_grades_df.orderBy(xxhash64("doc_id")).limit(max_examples))
        )
        train_df = (
            docs.join(sample_df, "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.min("text").alias("text"))
        )
        feature_table = train_df.mapInArrow(
            _featurize_batches, "grade double, buckets array<int>, style array<double>"
        ).toArrow()
    if not len(feature_table):
        return Grader(None)
    feature_batches = [
        _features_from_rows(batch) for batch in feature_table.to_batches() if len(batch)
    ]
    return Grader(fit_ordinal(feature_batches, feature_table["grade"].to_numpy()))


@dataclass(frozen=True)
class Grader:
    """Scores documents. With no training data, ``model`` is None, scores are null and only blank texts are dropped."""

    model: OrdinalModel | None

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``latent_score``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

        The tail probability is ``P(grade >= min_grade)``; a document is kept if it is at least ``min_probability``.
        Null and blank texts are never kept. Rows with null ids are preserved.
        """
        return self._graded(
            docs, col("doc_id"), min_grade, min_probability
        ).withColumnRenamed("row", "doc_id")

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the documents that ``grade`` marks as kept, preserving all columns."""
        return (
            self._graded(docs, struct("*"), min_grade, min_probability)
            .filter("kept")
            .select("row.*")
        )

    def _graded(
        self,
        docs: DataFrame,
        passthrough_col: Column,
        min_grade: float,
        min_probability: float,
    ) -> DataFrame:
        score = expected = tail_prob = lit(None).cast("double")
        if self.model:
            score = self._latent_score()
            grades = self.model.grades.tolist()
            p_above = [
                1 / (1 + exp(threshold - col("latent_score")))
                for threshold in self.model.thresholds.tolist()
            ]
            p_at_least = [lit(1.0), *p_above, lit(0.0)]
            expected = sum(
                prob * (high - low)
                for prob, (low, high) in zip(p_at_least, pairwise([0, *grades]))
            )
            tail_prob = p_at_least[np.searchsorted(grades, min_grade)]
        is_kept = col("has_words") & coalesce(tail_prob >= min_probability, lit(True))
        scored_df = docs.select(
            passthrough_col, score, text_or_empty().rlike(WORD)
        ).toDF("row", "latent_score", "has_words")
        return scored_df.select(
            "row",
            "latent_score",
            expected.alias("expected_grade"),
            tail_prob.alias("tail_probability"),
            is_kept.alias("kept"),
        )

    def _latent_score(self) -> Column:
        model = self.model

        @arrow_udf("double")
        def latent_score(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                model.scores(extract_features(chunk)) for chunk in chunk_texts(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

        return latent_score(text_or_empty())


def extract_features(column: pa.Array) -> Features:
    texts = TextBatch(column)
    words = texts.words(PUNCTUATION_SPLIT_TABLE)
    terms = np.column_stack([words.values, _hash_stems(texts, words)]) >> np.uint64(
        64 - BUCKET_BITS
    )
    buckets = RaggedArray(
        terms.astype(np.int32).ravel(), words.offsets * terms.shape[1]
    ).distinct()

    char_classes = texts.translated(_CHAR_CLASS_LOOKUP)
    class_bigrams = char_classes[:-1] * _CHAR_CLASS_COUNT + char_classes[1:]
    bounds = pairwise(texts.offsets.tolist())
    counts = np.array(
        [
            np.bincount(class_bigrams[start : stop - 1], minlength=_CHAR_CLASS_COUNT**2)
            for start, stop in bounds
        ]
    )
    word_bigrams = words.shingles(2)
    # Smoothing constants in the denominators prevent extreme ratios for very short texts.
    frequencies = counts / (counts.sum(axis=1, keepdims=True) + 100)
    repetition = (word_bigrams.sizes - word_bigrams.distinct().sizes) / (
        4 * word_bigrams.sizes + 80
    )
    return Features(buckets, _STYLE_SCALE * np.column_stack([frequencies, repetition]))


def _hash_stems(texts: TextBatch, words: Words) -> np.ndarray:
    """Return a case-sensitive hash of the first ``STEM_BYTES`` bytes of each word."""
    byte_windows = np.lib.stride_tricks.sliding_window_view(texts.translated(), 8)
    shift_bits = 64 - 8 * np.minimum(words.ends - words.starts, STEM_BYTES)
    return splitmix64(
        byte_windows[words.starts].view(">u8").ravel() >> shift_bits.astype(np.uint64)
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        features = extract_features(chunk["text"])
        buckets = pa.ListArray.from_arrays(
            features.buckets.offsets.astype(np.int32), features.buckets.values
        )
        yield pa.record_batch(
            {
                "grade": chunk["grade"],
                "buckets": buckets,
                "style": pa.array(list(features.style)),
            }
        )


def _features_from_rows(batch: pa.RecordBatch) -> Features:
    offsets = batch["buckets"].offsets.to_numpy()
    buckets = RaggedArray(batch["buckets"].flatten().to_numpy(), offsets - offsets[0])
    return Features(
        buckets, batch["style"].flatten().to_numpy().reshape(len(batch), -1)
    )
