"""Test quality signals against a Python reference and check the calibrated cutoffs' false rejection bound."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from docketry.llm.quality_rules import (
    apply_cutoffs,
    binomial_p_value,
    calibrate_cutoffs,
    compute_quality_signals,
)
from docketry.storage import materialize
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, junk, prose, split, table
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, good boolean"


def compute_base_counts(text: str | None) -> tuple:
    words = split(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_signals_match_python_reference(spark):
    repeated_text = f"{prose(1, 15)} {prose(1, 15)}"
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx \nx",
        "<b>#1 & 5%</b>",
        prose(2, 19),
        prose(2, 20),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                f"{repeated_text} {prose(3, 70)}",
                f"{repeated_text} {prose(3, 69)}",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = Counter((doc_id, *compute_base_counts(text)) for doc_id, text in rows)
    assert (
        collect_tuples(
            compute_quality_signals(make_corpus(spark, rows), "lang"), *columns
        )
        == expected
    )


def test_binomial_p_value_matches_exact_cdf(spark):
    cases_df = table(
        spark, [(0, 59), (1, 100), (4, 100), (30, 1_000)], "hits long, trials long"
    )
    for hits, trials, p_value in cases_df.select(
        "*", binomial_p_value(col("hits"), col("trials"), 0.05)
    ).collect():
        expected = sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(hits + 1)
        )
        assert p_value == pytest.approx(expected)


def test_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    strata = ["en"] * 250 + [None] * 250 + ["de"] * 20
    rows = [
        (doc_id, (prose if doc_id % 5 else junk)(doc_id, 60), lang)
        for doc_id, lang in enumerate(strata)
    ]
    labels = [
        *((doc_id, doc_id % 5 > 0) for doc_id in range(len(rows))),
        (1, True),
        (2, None),
        (None, False),
    ]
    signals_df = materialize(compute_quality_signals(make_corpus(spark, rows), "lang"))
    cutoffs_df = calibrate_cutoffs(signals_df, table(spark, labels, LABELS_SCHEMA))
    p_values = {row.stratum: row.p_value for row in cutoffs_df.collect()}
    assert p_values.keys() == {"en", None} and max(p_values.values()) <= 0.05 / 3

    rejected_ids = {
        row.doc_id
        for row in apply_cutoffs(signals_df, cutoffs_df).collect()
        if not row.kept
    }
    assert set(range(0, 500, 5)) <= rejected_ids <= set(range(500))
    assert len(rejected_ids) - 100 <= 0.05 * 400


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_only_base_rules_apply_when_labels_are_empty(spark, rows):
    signals_df = compute_quality_signals(make_corpus(spark, rows), "lang")
    result_df = apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, table(spark, [], LABELS_SCHEMA))
    )
    assert collect_tuples(result_df, "doc_id", "kept") == Counter(
        (doc_id, not compute_base_counts(text)[-1]) for doc_id, text in rows
    )
