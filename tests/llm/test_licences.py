"""Test licence detection against Dice coefficients computed in plain Python."""

from itertools import pairwise

import pytest

from docketry.llm.licence_templates import TEMPLATES, Template
from docketry.llm.licences import scan_licences
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, prose


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"é {prose(1, 50)}\n{template.text.upper()}\n{prose(2, 50)}"
        for template in TEMPLATES
    ]
    for row in scan_licences(make_corpus(spark, enumerate(texts))).collect():
        assert [(match.licence, match.dice) for match in row.matches] == [
            (TEMPLATES[row.doc_id].licence, 1)
        ]


def test_size_bounds_do_not_prune_matching_templates(spark):
    # Synthetic licences, each a prefix of the next.
    words = [f"term{i}" for i in range(200)]
    templates = [
        Template(licence=str(n), terms="permissive", text=" ".join(words[:n]))
        for n in (30, 45, 120)
    ]
    texts = [" ".join(words[:length]) for length in range(2, 200)]

    def compute_dice(text: str, template: Template) -> float:
        text_bigrams = set(pairwise(text.split()))
        template_bigrams = set(pairwise(template.text.split()))
        return (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )

    for row in scan_licences(make_corpus(spark, enumerate(texts)), templates).collect():
        # A passage ends at the last bigram that appears in any template.
        text = texts[row.doc_id][: len(templates[-1].text)]
        max_dice = max(compute_dice(text, template) for template in templates)
        expected = [(max_dice, 0, len(text))] if max_dice >= 0.85 else []
        assert [
            (match.dice, match.start, match.end) for match in row.matches
        ] == expected


def test_ties_resolve_to_first_template(spark):
    templates = [
        Template(licence=name, terms="permissive", text=prose(0, 30))
        for name in ("first", "second")
    ]
    (row,) = scan_licences(make_corpus(spark, [(1, prose(0, 30))]), templates).collect()
    assert [match.licence for match in row.matches] == ["first"]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_texts_without_licences_have_no_matches(spark, rows):
    assert scan_licences(make_corpus(spark, rows)).collect() == [
        (doc_id, []) for doc_id, _ in rows
    ]
