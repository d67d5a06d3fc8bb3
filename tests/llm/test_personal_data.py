"""Test PII patterns against reference regexes and Viterbi decoding against brute force. All PII is synthetic."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from docketry.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    find_pattern_spans,
)
from docketry.llm.span_crf import Segment, viterbi_decode
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, prose


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 a.b@example.org.", [("email", 2, 17)]),
        ("192.0.2.255 192.0.2.256 1192.0.2.1", [("ip", 0, 11)]),
        ("4111 1111 1111 1111, 4111-1111-1111-1112", [("card", 0, 19)]),
        ("4111 1111 1111 1111 1111 1111", []),
        ("+1 (202) 555-0143, +1 555 01", [("phone", 0, 17)]),
    ],
)
def test_pattern_matches_are_validated_by_pii_type(text, spans):
    assert find_pattern_spans(text) == spans


def test_email_spans_match_reference_regex():
    rng = random.Random(0)
    email_regex = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5_000):
        text = "".join(rng.choices("aab@..-_ é", k=30))
        assert [span[1:] for span in find_pattern_spans(text)] == [
            match.span() for match in email_regex.finditer(text)
        ]


def test_viterbi_decode_finds_highest_scoring_segmentation():
    rng = np.random.default_rng(0)

    def score_path(path: list[Segment], transitions: np.ndarray) -> float:
        end_labels = {seg.stop: seg.label for seg in path}
        start_labels = {seg.first: seg.label for seg in path}
        transition_score = sum(
            transitions[end_labels.get(pos, 0), start_labels.get(pos, 0)]
            for pos in end_labels.keys() | start_labels.keys()
        )
        return transition_score + sum(seg.score for seg in path)

    for _ in range(100):
        transitions, segment_specs = (
            rng.normal(size=(3, 3)),
            rng.integers([0, 1, 1], [6, 4, 3], (7, 3)).tolist(),
        )
        segments = sorted(
            Segment(start, start + length, label, rng.normal())
            for start, length, label in segment_specs
        )
        candidates = (
            path for count in range(8) for path in combinations(segments, count)
        )
        best_score = max(
            score_path(path, transitions)
            for path in candidates
            if all(a.stop <= b.first for a, b in pairwise(path))
        )
        assert score_path(
            viterbi_decode(segments, transitions.tolist()), transitions
        ) == pytest.approx(best_score)


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(
        make_corpus(
            spark,
            [*((doc_id, prose(doc_id, 40)) for doc_id in range(50)), *EDGE_CASE_ROWS],
        )
    )


def test_model_detects_pii_missed_by_patterns(spark, model):
    pii_values = ["Maria Keller", "12 Harbor Street", "maria@example.org"]
    text = (
        "😀 {}\nMy name is {} and I live at {} near here, so write to {} soon.".format(
            prose("x", 20), *pii_values
        )
    )
    (row,) = find_personal_data(make_corpus(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == pii_values
    assert [span.by_pattern for span in row.spans] == [False, False, True]
    assert "[email] soon." in row.masked and not any(
        value in row.masked for value in pii_values
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_texts_without_pii_are_not_masked(spark, model, rows):
    results = find_personal_data(make_corpus(spark, rows), model).collect()
    assert results == [(doc_id, [], text or "") for doc_id, text in rows]


def test_model_fits_on_empty_corpus(spark):
    assert fit_personal_data_model(make_corpus(spark, [])).kinds
