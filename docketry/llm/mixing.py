"""Resample a corpus to target domain weights under soft domain membership, using only DataFrame functions.

A naive Bayes classifier over hashed words, trained on a labelled table, gives every document a posterior over the
domains. A document with ``n`` tokens that is sampled at ``rate`` adds ``rate * n * posterior`` expected tokens to
each domain. The per-document sampling rates are fitted by projected gradient descent on the squared distance between
these totals and the targets. Each step is one aggregation over all documents, and only domain totals are collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.corpus import (
    select_id_and_text,
    read_corpus,
    scratch_tables,
    checkpoint_table,
    semi_join_ids,
    split_words,
)
from docketry.operators.joins import join_lookup

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}

WORD_BUCKETS = 1 << 16
SMOOTHING = 0.5
STEPS_PER_CHECKPOINT = 8
# Mixed-domain documents make the largest budget allowed by max_rate infeasible, so the default stays below it.
HEADROOM = 0.95


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count for the ``LANGUAGE_WEIGHTS`` mix."""
    rates_df = mix_languages(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    ).rates
    posterior_cols = [
        col("posterior")[i].alias(f"p_{language}")
        for i, language in enumerate(LANGUAGE_WEIGHTS)
    ]
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def mix_languages(docs: DataFrame, labels: DataFrame, max_rate: float = 4.0) -> Mixture:
    """Fit a mixture to ``LANGUAGE_WEIGHTS``, using ``lang`` as ground truth only for documents in ``labels``."""
    labelled_df = semi_join_ids(
        docs.select("doc_id", "text", col("lang").alias("domain")), labels
    )
    return fit_rates(
        compute_posteriors(docs, labelled_df, list(LANGUAGE_WEIGHTS)),
        LANGUAGE_WEIGHTS,
        max_rate=max_rate,
    )


def compute_posteriors(
    docs: DataFrame, labelled_df: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return ``n_tokens`` and the ``posterior`` over ``domains``, plus a final "other" class, for each ``doc_id``.

    ``labelled_df`` has ``text`` and ``domain``; rows with a null domain are ignored. A domain with no labelled words
    gets posterior 0. If no domain has any, every document is classified as "other". The prior is uniform. Words are
    not independent, so the log-likelihood of ``n`` words is divided by ``sqrt(n)``. Null or blank text has no tokens.
    Rows with the same id are aggregated into one document, and rows with a null id are dropped.
    """
    indices = range(len(domains) + 1)
    label = coalesce(
        *(when(col("domain") == name, i) for i, name in enumerate(domains)),
        lit(len(domains)),
    )
    train_df = _word_buckets(
        labelled_df.filter(isnotnull("domain")), label.alias("place")
    ).dropna()
    count_cols = [count_if(col("place") == i).alias(f"n{i}") for i in indices]
    counts_df = checkpoint_table(train_df.groupBy("bucket").agg(*count_cols))
    totals = counts_df.agg(*(F.sum(f"n{i}") for i in indices)).fillna(0).first()
    observed = [i for i in indices if totals[i]] or [len(domains)]

    # Smooth towards each word's overall frequency so that a domain's small size does not bias its scores.
    word_freq = sum(col(f"n{i}") for i in indices) / max(sum(totals), 1)
    lifts = [
        log(col(f"n{i}") / max(totals[i], 1) / word_freq + SMOOTHING).alias(f"lift{i}")
        for i in observed
    ]
    lift_sums = [zeroifnull(F.sum(f"lift{i}")).alias(f"lift{i}") for i in observed]
    scores_df = (
        _word_buckets(select_id_and_text(docs), col("doc_id"))
        .join(broadcast(counts_df.select("bucket", *lifts)), "bucket", "left")
        .groupBy("doc_id")
        .agg(count("bucket").alias("n_tokens"), *lift_sums)
    )
    max_score = array_max(array(*(f"lift{i}" for i in observed)))
    temperature = sqrt(greatest("n_tokens", lit(1)))
    odds = [
        exp((col(f"lift{i}") - max_score) / temperature) if i in observed else lit(0.0)
        for i in indices
    ]
    total_odds = sum(col("odds")[i] for i in indices)
    return scores_df.withColumn("odds", array(*odds)).select(
        "doc_id",
        "n_tokens",
        array(*(col("odds")[i] / total_odds for i in indices)).alias("posterior"),
    )


def _word_buckets(df: DataFrame, key: Column) -> DataFrame:
    """Explode text into words and hash each into one of ``WORD_BUCKETS``. Text with no words gets one null bucket."""
    words_df = df.select(key, explode_outer(split_words(col("text"))).alias("bucket"))
    return words_df.withColumn(
        "bucket", when(isnotnull("bucket"), pmod(F.hash("bucket"), WORD_BUCKETS))
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the requested (``targets``) and fitted (``expected``) token counts per domain.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` (the stochastically rounded rate).
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` repeated ``copies`` times, preserving all columns."""
        nested_df = docs.select("doc_id", struct("*").alias("row"))
        sampled_df = join_lookup(
            nested_df,
            self.rates.filter("copies > 0").select("doc_id", "copies"),
            ["doc_id"],
            "inner",
        )
        return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )


def fit_rates(
    posteriors_df: DataFrame,
    weights: Mapping[str, float],
    *,
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that split ``budget`` tokens across domains by ``weights``.

    ``posteriors_df`` is the output of ``compute_posteriors`` for the same domains; other domains have weight 0. The
    weight of a domain with no tokens is redistributed to the rest. The budget defaults to the corpus token count,
    reduced if the scarcest domain cannot fill its share. Documents with no tokens get rate 0. The fit converges when a
    step changes the totals by at most ``tolerance`` times the budget. Infeasible targets yield the closest mixture.
    """
    if max_rate <= 0 or min(weights.values(), default=-1) < 0:
        raise ValueError(
            "weights must be given and not negative, and max_rate must be positive"
        )
    indices = range(len(weights) + 1)

    def sum_domain_tokens(df: DataFrame) -> list[float]:
        sampled_tokens = col("rate") * col("n_tokens")
        return list(
            df.agg(
                *(
                    zeroifnull(F.sum(sampled_tokens * col("posterior")[i]))
                    for i in indices
                )
            ).first()
        )

    with scratch_tables() as materialize:
        df = materialize(posteriors_df.withColumn("rate", lit(1.0)))
        available = sum_domain_tokens(df)
        targets = _compute_token_targets(
            [*weights.values(), 0], available, budget, max_rate
        )
        uniform_rate = min(sum(targets) / max(sum(available), 1), max_rate)
        df, expected = df.withColumn("rate", lit(uniform_rate)), [
            uniform_rate * tokens for tokens in available
        ]

        for step in range(1, max_steps + 1):
            # Scaling each domain's error by its size and each rate by its token count bounds the curvature at 1,
            # so a step size of 1 always reduces the loss.
            errors = [
                (fitted - target) / max(size, 1)
                for fitted, target, size in zip(expected, targets, available)
            ]
            gradient = sum(col("posterior")[i] * errors[i] for i in indices)
            df = df.withColumn(
                "rate", least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
            )
            df = materialize(df) if step % STEPS_PER_CHECKPOINT == 0 else df
            previous, expected = expected, sum_domain_tokens(df)
            if math.dist(previous, expected) <= tolerance * sum(targets):
                break

        rounding_noise = pmod(xxhash64("doc_id", lit(seed)), 1 << 30) / (1 << 30)
        df = df.withColumn(
            "rate", when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
        )
        rates_df = checkpoint_table(
            df.withColumn("copies", floor(col("rate") + rounding_noise).cast("int"))
        )
    return Mixture(rates_df, dict(zip(weights, targets)), dict(zip(weights, expected)))


def _compute_token_targets(
    weights: list[float], available: list[float], budget: float | None, max_rate: float
) -> list[float]:
    effective_weights = [
        weight if tokens >= 1 else 0 for weight, tokens in zip(weights, available)
    ]
    shares = [weight / (sum(effective_weights) or 1) for weight in effective_weights]
    if budget is None:
        limits = [
            HEADROOM * max_rate * tokens / share
            for share, tokens in zip(shares, available)
            if share
        ]
        budget = min([sum(available), *limits])
    return [budget * share for share in shares]
