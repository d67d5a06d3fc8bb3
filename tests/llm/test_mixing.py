"""Test domain posteriors on held-out texts and token totals under the fitted sampling rates."""

from collections import Counter

import numpy as np
import pytest

from docketry.llm.mixing import fit_rates, mix_languages, compute_posteriors
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, prose, table
from tests.support import collect_tuples

MEMBERS_SCHEMA = "doc_id long, n_tokens long, posterior array<double>"


def test_posteriors_reflect_domain_vocabulary(spark):
    examples = [
        *((prose(lang, 4_000, lang), lang) for lang in ("en", "de", "xx")),
        (None, "en"),
        ("word", None),
    ]
    texts = [
        prose(1, 80, "en"),
        prose(2, 80, "de"),
        prose(3, 80, "xx"),
        f"{prose(4, 40, 'en')} {prose(5, 40, 'de')}",
    ]
    docs_df = make_corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    results = compute_posteriors(
        docs_df, table(spark, examples, "text string, domain string"), ["en", "de"]
    ).collect()
    posteriors = {row.doc_id: row.posterior for row in results}
    expected = [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0.5, 0.5, 0]]
    assert np.array([posteriors[doc_id] for doc_id in range(4)]) == pytest.approx(
        np.array(expected), abs=0.1
    )
    edge_case_token_counts = {
        row.doc_id: row.n_tokens for row in results if row.doc_id > 3
    }
    assert edge_case_token_counts == {
        9001: 0,
        9002: 0,
        9003: 0,
        9004: 3,
        9005: 60,
        9006: 30_000,
    }


def test_sampling_rates_meet_token_targets_for_mixed_documents(spark):
    members = [
        (doc_id, 10 + doc_id % 7, [(share := min(doc_id / 50, 1.0)), 1 - share, 0.0])
        for doc_id in range(100)
    ]
    mixture = fit_rates(
        table(spark, members, MEMBERS_SCHEMA), {"a": 1, "b": 1}, budget=1_000
    )
    rates = mixture.rates.collect()
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    token_totals = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rates
    )
    assert token_totals == pytest.approx([500, 500, 0], abs=2)

    docs_df = make_corpus(spark, [(doc_id, "text") for doc_id in range(100)])
    sampled_df = mixture.draw(docs_df)
    assert sampled_df.columns == docs_df.columns
    assert collect_tuples(sampled_df, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in rates}
    )


def test_sampling_rate_is_capped_for_infeasible_target(spark):
    members_df = table(
        spark,
        [(1, 100, [1.0, 0.0, 0.0]), (2, 10, [0.0, 1.0, 0.0]), (3, 0, [0.5, 0.5, 0.0])],
        MEMBERS_SCHEMA,
    )
    rates_df = fit_rates(members_df, {"a": 1, "b": 1}, budget=100, max_rate=2).rates
    assert dict(rates_df.select("doc_id", "rate").collect()) == pytest.approx(
        {1: 0.5, 2: 2, 3: 0}
    )


def test_empty_corpus_produces_empty_sample(spark):
    docs_df = make_corpus(spark, [])
    assert (
        mix_languages(docs_df, table(spark, [], "doc_id long")).draw(docs_df).isEmpty()
    )
