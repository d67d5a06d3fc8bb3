"""Train a hierarchical Pitman-Yor bigram language model on a corpus and score texts with it.

Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended to each. The end token is
also the context of a text's first token. No unigrams or bigrams are pruned.

The model is never collected on a single node. The vocabulary is partitioned into slices, and bigrams into a square
grid of cells keyed by (context slice, word slice). A task holds one cell and its two slices, so even the bigrams
of the most frequent context are spread across a whole grid row.

Sampling uses the Chinese restaurant process representation (see ``seating``): each context is a restaurant, each
distinct bigram a dish and each occurrence a customer. In a Gibbs sweep, each cell resamples its table counts, then
each slice aggregates them and resamples its part of the root restaurant. All random draws are seeded by sweep and
grid position, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    create_map,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    try_element_at,
)

from docketry.frames import union_all
from docketry.llm.corpus import (
    select_id_and_text,
    read_corpus,
    scratch_tables,
    checkpoint_table,
)
from docketry.llm.packs import (
    PACK_SCHEMA,
    Bucket,
    to_record_batch,
    pack,
    map_buckets,
    to_record_array,
    pack_by_bucket,
)
from docketry.llm.seating import TOTALS_DTYPE, PitmanYorPrior, RootRestaurant
from docketry.llm.words import TextBatch, chunk_batches, run_starts, splitmix64

TOKENS_PER_CELL = 2_000_000
WORDS_PER_SLICE = 500_000
SHORT_CODES = 1 << 18
BUSIEST_CELLS = 1_000

_END_TOKEN = np.uint64(0)
_LOW_32_MASK = (1 << 32) - 1
_WORD_DTYPE = np.dtype([("word", "<u8"), ("count", "<i8")])
_PAIR_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<i8")])
_TOKEN_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("doc_id", "<i8")])
# A dish stores its context and word as indices into the cell's two vocabulary slices.
_DISH_DTYPE = np.dtype([("context", "<i4"), ("word", "<i4"), ("customers", "<i8")])
_SCORE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("n_tokens", "<i8"),
        ("n_known", "<i8"),
        ("base_score", "<f8"),
        ("score", "<f8"),
    ]
)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the corpus, holding one in seven out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.sampler.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def fit_language_model(
    docs: DataFrame,
    *,
    context_prior: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=10),
    root_prior: PitmanYorPrior = PitmanYorPrior(discount=0.5, strength=10),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    cell_tokens: int = TOKENS_PER_CELL,
) -> LanguageModel:
    """Fit on every row's ``text``, including duplicates, keeping ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Each sweep resamples every dish from its full conditional, so few sweeps are needed. ``cell_tokens`` controls
    task size. With empty input, the model contains only the unknown word and assigns every text probability 1.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError(
            "at least one sample is needed, after no or more sweeps of burn-in"
        )
    texts = docs.select("text")
    with scratch_tables() as materialize:
        partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        vocab_size, n_tokens = word_counts.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        n_slices = max(
            1,
            math.ceil(math.sqrt(n_tokens / cell_tokens)),
            math.ceil(vocab_size / WORDS_PER_SLICE),
        )
        top_words = (
            word_counts.orderBy(desc("count"), "word")
            .limit(SHORT_CODES)
            .toArrow()["word"]
            .to_numpy()
        )
        grid = _GridPartitioner(n_slices, top_words.view(np.uint64))
        vocabulary = checkpoint_table(
            map_buckets(
                word_counts.mapInArrow(grid.words_to_slices, PACK_SCHEMA),
                n_slices,
                _sort_slice,
            )
        )

    bigrams = texts.mapInArrow(grid.pairs_to_cells, PACK_SCHEMA)
    cell_inputs = union_all([grid.to_cells(vocabulary), bigrams])
    dishes = checkpoint_table(
        map_buckets(
            cell_inputs, n_slices**2, _count_dishes, f"{PACK_SCHEMA}, customers long"
        )
    )

    sampler = _GibbsSampler(
        context_prior, root_prior, seed, n_slices, vocab_size, n_tokens
    )
    states: list[DataFrame] = []
    for _ in range(1 + burn_in + samples):
        table_counts = map_buckets(
            union_all([dishes, *map(grid.to_cells, states[-1:])]),
            n_slices**2,
            sampler.reseat_cell,
        )
        states.append(
            checkpoint_table(
                map_buckets(
                    table_counts,
                    n_slices,
                    sampler.reseat_root,
                    f"{PACK_SCHEMA}, customers long, tables long",
                )
            )
        )
        sampler = sampler.after_sweep(
            *states[-1].agg(F.sum("customers"), F.sum("tables")).fillna(0).first()
        )
    slices = union_all([vocabulary, *states[burn_in:]])
    return LanguageModel(
        grid, replace(sampler, first_sample=burn_in + 1), slices, dishes
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose DataFrames are checkpointed under ``spark.checkpoint.dir``."""

    grid: _GridPartitioner
    sampler: _GibbsSampler
    slices: DataFrame
    dishes: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each ``doc_id``.

        ``score`` is the log10 probability of the text, with each token's probability averaged over the Gibbs
        samples. ``base_score`` is an add-one unigram baseline. A null or empty text is scored as just the end
        token. Rows with the same ID are summed as one document, and rows with a null ID are dropped.
        """
        n_cells = self.grid.side**2
        replicas_by_cell = self._copies_of_busy_cells()
        replica_map = create_map(
            *(
                lit(value).cast("long")
                for item in replicas_by_cell.items()
                for value in item
            )
        )
        n_replicas = (
            coalesce(try_element_at(replica_map, "bucket"), lit(1))
            if replicas_by_cell
            else lit(1)
        )
        replicated_model = (
            union_all([self.dishes, self.grid.to_cells(self.slices)])
            .withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))
            .withColumn(
                "bucket", col("bucket") + col("copy") * lit(n_cells).cast("long")
            )
        )
        tokens = select_id_and_text(docs).mapInArrow(
            partial(self.grid.tokens_to_cells, replicas_by_cell), PACK_SCHEMA
        )
        # Use one more partition than there are cells so a cell's replicas go to different tasks.
        partial_scores = map_buckets(
            union_all([replicated_model, tokens]), n_cells + 1, self.sampler.score_cell
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = map_buckets(partial_scores, n_cells, _aggregate_partial_scores, schema)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _copies_of_busy_cells(self) -> dict[int, int]:
        """Return replica counts for skewed cells, where frequent bigrams cause at least twice the mean load."""
        mean_load = max(self.sampler.tokens / self.grid.side**2, 1)
        loads = self.dishes.select(
            "bucket", floor(col("customers") / mean_load).alias("copies")
        )
        return dict(
            loads.where("copies > 1")
            .orderBy(desc("copies"), "bucket")
            .take(BUSIEST_CELLS)
        )


def _tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens and the token count per text. A token's context is the preceding token."""
    words = TextBatch(chunk["text"]).words()
    return np.insert(words.values, words.offsets[1:], _END_TOKEN), words.sizes + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words, counts = np.unique(_tokenize(chunk)[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


@dataclass(frozen=True)
class _GridPartitioner:
    """Assigns word ``w`` to slice ``w % side`` and each bigram to the cell given by its two slices.

    The ``SHORT_CODES`` most frequent words are encoded by rank and all others by hash. This encoding only serves
    to reduce the size of the packed records.
    """

    side: int
    frequent: np.ndarray

    def _coder(self) -> Callable[[np.ndarray], np.ndarray]:
        rank_index = pd.Index(self.frequent)

        def encode(hashes: np.ndarray) -> np.ndarray:
            ranks = rank_index.get_indexer(hashes)
            return np.where(
                ranks < 0, hashes | np.uint64(1 << 63), ranks.astype(np.uint64)
            )

        return encode

    def _slices(self, words: np.ndarray) -> np.ndarray:
        return (words % np.uint64(self.side)).astype(np.int64)

    def _cells(self, records: np.ndarray) -> np.ndarray:
        return self._slices(records["context"]) * self.side + self._slices(
            records["word"]
        )

    def words_to_slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encode = self._coder()
        for batch in batches:
            words = encode(batch["word"].to_numpy().view(np.uint64))
            yield pack_by_bucket(
                to_record_array(_WORD_DTYPE, words, batch["count"].to_numpy()),
                self._slices(words),
            )

    def pairs_to_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encode = self._coder()
        for chunk in chunk_batches(batches):
            word_indices, words = pd.factorize(encode(_tokenize(chunk)[0]), sort=True)
            bigrams, counts = np.unique(
                np.roll(word_indices, 1) << 32 | word_indices, return_counts=True
            )
            records = to_record_array(
                _PAIR_DTYPE, words[bigrams >> 32], words[bigrams & _LOW_32_MASK], counts
            )
            yield pack_by_bucket(records, self._cells(records))

    def tokens_to_cells(
        self, replicas_by_cell: dict[int, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encode = self._coder()
        skewed_cells = pd.Index(replicas_by_cell, np.int64)
        replica_counts = np.array([*replicas_by_cell.values(), 1], np.uint64)
        for chunk in chunk_batches(batches):
            tokens, doc_lengths = _tokenize(chunk)
            words = encode(tokens)
            doc_ids = chunk["doc_id"].to_numpy()
            records = to_record_array(
                _TOKEN_DTYPE, np.roll(words, 1), words, np.repeat(doc_ids, doc_lengths)
            )
            cell_ids = self._cells(records)
            salt = (
                np.repeat(splitmix64(doc_ids), doc_lengths)
                % replica_counts[skewed_cells.get_indexer(cell_ids)]
            )
            yield pack_by_bucket(
                records, cell_ids + salt.astype(np.int64) * self.side**2
            )

    def to_cells(self, slices: DataFrame) -> DataFrame:
        """Replicate each slice's parts across its grid row as 'context ...' and its grid column as 'word ...'."""
        slice_id = col("bucket")
        other_slice_id = col("other").cast("long")
        targets = [
            struct(
                cell.alias("bucket"), concat_ws(" ", lit(role), "part").alias("part")
            )
            for role, cell in (
                ("context", slice_id * self.side + other_slice_id),
                ("word", other_slice_id * self.side + slice_id),
            )
        ]
        slice_pairs = slices.withColumn(
            "other", explode(sequence(lit(0), lit(self.side - 1)))
        )
        return slice_pairs.select(inline(array(*targets)), "records", "data")


def _with_sums(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    for name, column in columns.items():
        batch = batch.append_column(name, pa.array([column.sum()], pa.int64()))
    return batch


def _sort_slice(bucket: Bucket) -> Iterator[pa.RecordBatch]:
    words = np.concatenate(list(bucket.stream(_WORD_DTYPE)))
    yield pack(words[np.argsort(words["word"])], bucket.number, "vocabulary")


def _read_vocabularies(cell: Bucket) -> tuple[np.ndarray, np.ndarray]:
    return cell.part("context vocabulary", _WORD_DTYPE), cell.part(
        "word vocabulary", _WORD_DTYPE
    )


def _count_dishes(cell: Bucket) -> Iterator[pa.RecordBatch]:
    """Sum a cell's bigram counts, merging incrementally to bound the buffer of unmerged counts."""
    context_lookup, word_lookup = (
        pd.Index(entries["word"].copy()) for entries in _read_vocabularies(cell)
    )
    partial_counts = [np.empty((2, 0), np.int64)]
    for bigrams in cell.stream(_PAIR_DTYPE):
        keys = context_lookup.get_indexer(
            bigrams["context"]
        ) << 32 | word_lookup.get_indexer(bigrams["word"])
        partial_counts.append(np.stack([keys, bigrams["count"]]))
        if sum(chunk.size for chunk in partial_counts[1:]) > max(
            partial_counts[0].size, 2 * TOKENS_PER_CELL
        ):
            partial_counts = [_merge_counts(partial_counts)]
    keys, counts = _merge_counts(partial_counts)
    dishes = to_record_array(_DISH_DTYPE, keys >> 32, keys & _LOW_32_MASK, counts)
    yield _with_sums(pack(dishes, cell.number, "dishes"), customers=counts)


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    return np.stack(
        [keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
    )


@dataclass(frozen=True)
class _GibbsSampler:
    """Executor-side steps of the Gibbs sampler. ``roots`` holds one entry per completed sweep."""

    context_prior: PitmanYorPrior
    root_prior: PitmanYorPrior
    seed: int
    side: int
    vocabulary: int
    tokens: int
    roots: tuple[RootRestaurant, ...] = ()
    first_sample: int = 0

    def after_sweep(self, n_customers: int, n_tables: int) -> _GibbsSampler:
        return replace(
            self,
            roots=(
                *self.roots,
                RootRestaurant(self.root_prior, self.vocabulary, n_customers, n_tables),
            ),
        )

    def _random(
        self, sweep: int, stream_name: str, bucket_id: int = 0
    ) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, sweep, bucket_id, *stream_name.encode()]
        )

    def _tables(self, cell: Bucket, dishes: np.ndarray, sweep: int) -> np.ndarray:
        """Sample each dish's table count for a sweep. Sweep 0 initialises it to a power of the customer count."""
        if sweep == 0:
            return np.floor(dishes["customers"] ** self.context_prior.discount).astype(
                np.int64
            )
        cell_id = cell.number % self.side**2
        row, column = divmod(cell_id, self.side)
        context_totals, word_totals = (
            cell.part(f"{role} sweep {sweep - 1}", TOTALS_DTYPE)
            for role in ("context", "word")
        )
        masses = self.context_prior.draw_new_table_mass(
            context_totals["tables"], self._random(sweep, "contexts", row)
        )
        root_probs = self.roots[sweep - 1].probabilities(
            word_totals, self._random(sweep, "words", column)
        )
        weights = masses[dishes["context"]] * root_probs[dishes["word"]]
        return self.context_prior.draw_tables(
            dishes["customers"], weights, self._random(sweep, "dishes", cell_id)
        )

    def reseat_cell(self, cell: Bucket) -> Iterator[pa.RecordBatch]:
        """Resample a cell's table counts and emit sums by context to its row slice and by word to its column slice."""
        dishes = cell.part("dishes", _DISH_DTYPE)
        table_counts = self._tables(cell, dishes, len(self.roots))
        row, column = divmod(cell.number, self.side)
        by_context, by_word = (
            np.bincount(dishes[role], table_counts) for role in ("context", "word")
        )
        yield pack(to_record_array(TOTALS_DTYPE, by_context, 0, 0), row)
        yield pack(
            to_record_array(TOTALS_DTYPE, np.zeros(len(by_word)), by_word, 0), column
        )

    def reseat_root(self, bucket: Bucket) -> Iterator[pa.RecordBatch]:
        """Aggregate the table counts for a slice's words and resample their table counts in the root restaurant."""
        sweep = len(self.roots)
        totals = np.zeros(0, TOTALS_DTYPE)
        for subtotals in bucket.packs(TOTALS_DTYPE):
            totals = np.concatenate(
                [totals, np.zeros(max(len(subtotals) - len(totals), 0), TOTALS_DTYPE)]
            )
            for name in ("tables", "root_customers"):
                totals[name][: len(subtotals)] += subtotals[name]
        previous_table_count = self.roots[-1].tables if sweep else self.vocabulary
        weight = self.root_prior.draw_new_table_mass(
            previous_table_count, self._random(sweep, "root")
        ) / (self.vocabulary + 1)
        totals["root_tables"] = self.root_prior.draw_tables(
            totals["root_customers"],
            np.full(len(totals), weight),
            self._random(sweep, "root dishes", bucket.number),
        )
        packed_totals = pack(totals, bucket.number, f"sweep {sweep}")
        yield _with_sums(
            packed_totals,
            customers=totals["root_customers"],
            tables=totals["root_tables"],
        )

    def score_cell(self, cell: Bucket) -> Iterator[pa.RecordBatch]:
        """Score a cell's tokens and emit per-document partial sums, partitioned by ``doc_id``."""
        dishes = cell.part("dishes", _DISH_DTYPE)
        contexts, words = _read_vocabularies(cell)
        context_lookup = pd.Index(contexts["word"].copy())
        word_lookup = pd.Index(words["word"].copy())
        dish_lookup = pd.Index(
            dishes["context"].astype(np.int64) << 32 | dishes["word"]
        )
        contexts = _append_unknown_entry(contexts)
        words = _append_unknown_entry(words)

        prior = self.context_prior
        sweeps = range(self.first_sample, len(self.roots))
        mean_tables = sum(self._tables(cell, dishes, sweep) for sweep in sweeps) / len(
            sweeps
        )
        discounted_counts = _append_unknown_entry(
            dishes["customers"] - prior.discount * mean_tables
        )
        backoffs = [
            (
                prior.new_table_mass(
                    _append_unknown_entry(
                        cell.part(f"context sweep {sweep}", TOTALS_DTYPE)
                    )["tables"]
                ),
                self.roots[sweep].probabilities(
                    _append_unknown_entry(
                        cell.part(f"word sweep {sweep}", TOTALS_DTYPE)
                    )
                ),
            )
            for sweep in sweeps
        ]
        base_scores = np.log10(
            (words["count"] + 1) / (self.tokens + self.vocabulary + 1)
        )

        for tokens in cell.stream(_TOKEN_DTYPE):
            context_indices, word_indices = context_lookup.get_indexer(
                tokens["context"]
            ), word_lookup.get_indexer(tokens["word"])
            backoff_mass = sum(
                masses[context_indices] * root_probs[word_indices]
                for masses, root_probs in backoffs
            ) / len(sweeps)
            mass = (
                discounted_counts[
                    dish_lookup.get_indexer(context_indices << 32 | word_indices)
                ]
                + backoff_mass
            )
            # Every token is the context of exactly one other, so a word's unigram count equals its context count.
            scores = np.log10(
                mass / (prior.strength + contexts["count"][context_indices])
            )
            partial_scores = _sum_scores_by_doc(
                to_record_array(
                    _SCORE_DTYPE,
                    tokens["doc_id"],
                    1,
                    word_indices >= 0,
                    base_scores[word_indices],
                    scores,
                )
            )
            yield pack_by_bucket(
                partial_scores,
                splitmix64(partial_scores["doc_id"]) % np.uint64(self.side**2),
            )


def _append_unknown_entry(entries: np.ndarray) -> np.ndarray:
    """Append a zero-filled sentinel entry so failed lookups (index -1) resolve to zeros."""
    return np.concatenate([entries, np.zeros(1, entries.dtype)])


def _sum_scores_by_doc(partial_scores: np.ndarray) -> np.ndarray:
    group_starts = run_starts(partial_scores["doc_id"])
    sums = (
        np.add.reduceat(partial_scores[name], group_starts)
        for name in _SCORE_DTYPE.names[1:]
    )
    return to_record_array(_SCORE_DTYPE, partial_scores["doc_id"][group_starts], *sums)


def _aggregate_partial_scores(bucket: Bucket) -> Iterator[pa.RecordBatch]:
    totals = np.empty(0, _SCORE_DTYPE)
    for partial_scores in bucket.stream(_SCORE_DTYPE):
        totals = np.concatenate([totals, partial_scores])
        totals = _sum_scores_by_doc(totals.take(np.argsort(totals["doc_id"])))
    yield to_record_batch(totals)
