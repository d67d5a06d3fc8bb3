"""Test benchmark contamination detection against a brute-force all-pairs comparison."""

import re

import pytest

from docketry.llm.decontamination import find_leaks
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    prose,
    shingles,
    table,
)
from tests.support import collect_tuples

ITEMS = [(item_id, prose(("item", item_id), 20 + 5 * item_id)) for item_id in range(8)]
EDGE_CASE_ITEMS = [(100, None), (101, ""), (None, ITEMS[0][1]), ITEMS[1]]


def run_find_leaks(spark, docs, items):
    return find_leaks(
        make_corpus(spark, docs), table(spark, items, "item_id long, text string")
    )


def test_leaks_match_brute_force(spark):
    texts = [prose("clean", 500)]
    for item_id, item_text in ITEMS:
        words = item_text.split()
        variants = [
            item_text,
            ", ".join(words).upper(),
            replace_words(item_text, 1, item_id),
            " ".join(words[: len(words) // 3]),
        ]
        texts += [
            f"{prose(item_id, 3**item_id)} {variant} {prose(variant, 40)}"
            for variant in variants
        ]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (1, texts[1]),
        (500, f"{prose(0, 30_000)} {ITEMS[0][1]}"),
    ]

    def build_shingle_sets(rows):
        return {
            key: shingles(re.findall(r"\w+", (text or "").lower()))
            for key, text in rows
            if key is not None
        }

    shingles_by_item = build_shingle_sets(ITEMS)
    expected = {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles)): 1
        for doc_id, doc_shingles in build_shingle_sets(docs).items()
        for item_id, item_shingles in shingles_by_item.items()
        if 2 * len(item_shingles & doc_shingles) >= len(item_shingles)
    }
    assert len(expected) == 3 * len(ITEMS) + 1
    leaks_df = run_find_leaks(spark, docs, ITEMS + EDGE_CASE_ITEMS)
    assert (
        collect_tuples(leaks_df, "doc_id", "item_id", "item_shingles", "n_contained")
        == expected
    )


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (ITEMS, [])])
def test_finds_no_leaks_when_either_table_is_empty(spark, docs, items):
    assert run_find_leaks(spark, docs, items).isEmpty()
