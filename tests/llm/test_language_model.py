"""Test the Pitman-Yor language model's token counts, probabilities and held-out perplexity."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from docketry.llm.language_model import fit_language_model
from docketry.llm.seating import PitmanYorPrior, log_stirling
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, split

WORDS = [f"w{i}" for i in range(30)]


def make_random_walk_text(seed: int) -> str:
    """Generate text in which each word is followed by one of the next three in ``WORDS``, wrapping around."""
    rng, index, words = random.Random(seed), seed, []
    for _ in range(60):
        index = (index + rng.randint(1, 3)) % len(WORDS)
        words.append(WORDS[index])
    return " ".join(words)


TRAINING_ROWS = [
    *((doc_id, make_random_walk_text(doc_id)) for doc_id in range(80)),
    (80, None),
    (0, make_random_walk_text(0)),
    (81, "W1 " * 2_500),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(spark, TRAINING_ROWS), burn_in=1, samples=2, cell_tokens=1_000
    )


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split(text), None]
    )
    rows = [*TRAINING_ROWS, *EDGE_CASE_ROWS]
    tokens_by_doc = defaultdict(list)
    for doc_id, text in rows:
        tokens_by_doc[doc_id] += [*split(text), None]
    scores = model.score(make_corpus(spark, rows)).collect()
    assert sorted(row.doc_id for row in scores) == sorted(tokens_by_doc.keys() - {None})
    for row in scores:
        token_counts = [counts[token] for token in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10(
                (np.array(token_counts) + 1) / (counts.total() + len(counts) + 1)
            ).sum()
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = make_random_walk_text(1_000)
    original_row, reversed_row = sorted(
        model.score(
            make_corpus(spark, enumerate([text, " ".join(text.split()[::-1])]))
        ).collect()
    )
    assert original_row.score > original_row.base_score / 2
    assert original_row.perplexity < 4 and reversed_row.perplexity > 30


def test_out_of_vocabulary_word_has_low_nonzero_probability(spark, model):
    words = [*WORDS, "unseen"]
    texts = ["", *words, *(f"unseen {word}" for word in words)]
    probabilities = {
        texts[row.doc_id]: 10**row.score
        for row in model.score(make_corpus(spark, enumerate(texts))).collect()
    }
    assert sum(probabilities.values()) < 1
    assert probabilities["unseen unseen"] / probabilities["unseen"] < 1 / len(words)


@pytest.mark.parametrize("customers", [2, 12, 600])
def test_sampled_table_counts_match_conditional_mean(customers):
    prior = PitmanYorPrior(discount=0.7, strength=1)
    weight = 1.5
    n_samples = 20_000
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, prior.discount)[
        customers
    ] + table_counts * math.log(weight)
    samples = prior.draw_tables(
        np.full(n_samples, customers),
        np.full(n_samples, weight),
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(
        np.average(table_counts, weights=np.exp(log_weights - log_weights.max())),
        rel=0.05,
    )


def test_stirling_numbers_match_known_values_for_three_customers():
    assert np.exp(log_stirling(3, 0.5)[3]) == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


def test_model_fitted_on_empty_corpus_assigns_probability_one(spark):
    empty_model = fit_language_model(make_corpus(spark, []), burn_in=0, samples=1)
    assert empty_model.score(make_corpus(spark, [])).isEmpty()
    (row,) = empty_model.score(make_corpus(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, pytest.approx(0))
