"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from docketry.llm.jaccard_join import jaccard_join
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    prose,
    shingles,
    split,
)
from tests.support import collect_tuples


def make_near_duplicate_texts() -> list[str]:
    """Build near-duplicates above and below the similarity threshold.

    Also includes a chain of edits, excerpts of one text, texts with shared boilerplate and very short texts.
    """
    rng = random.Random(0)
    texts = ["One two", "one  TWO", "one two three", "a b c d e f g", "a b c d e f g h"]
    for group_id, n_words in enumerate([12, 25, 40, 90, 200, 700]):
        original = prose(group_id, n_words)
        texts += [
            replace_words(
                original, rng.randrange(n_words // 22 + 2), (group_id, copy_id)
            )
            for copy_id in range(14)
        ]
    texts.append(prose("chain", 150))
    for step in range(6):
        texts.append(replace_words(texts[-1], 3, step))
    source_words = prose("pieces", 160).split()
    texts += [
        " ".join(source_words[rng.randrange(50) : rng.randrange(90, 160)])
        for _ in range(20)
    ]
    return texts + [
        f"{prose('notice', 60)} {prose(('own', n), rng.randrange(5, 40))}"
        for n in range(30)
    ]


@pytest.mark.parametrize("min_percent", [75, 90])
def test_connected_components_match_brute_force(spark, min_percent):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    shingle_sets = {
        doc_id: shingles(split(text)) for doc_id, text in rows if doc_id is not None
    }
    component_ids, links = {doc_id: doc_id for doc_id in shingle_sets}, set()
    for low_id, high_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[low_id] & shingle_sets[high_id])
        union_size = (
            len(shingle_sets[low_id]) + len(shingle_sets[high_id]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= min_percent * union_size:
            links.add((high_id, low_id, intersection_size, union_size))
            root_id, merged_id = sorted([component_ids[low_id], component_ids[high_id]])
            component_ids = {
                doc_id: root_id if label == merged_id else label
                for doc_id, label in component_ids.items()
            }

    result = jaccard_join(make_corpus(spark, rows), min_percent=min_percent)
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    )
    assert (
        collect_tuples(result.documents, "doc_id", "n_shingles", "component_id")
        == expected
    )
    assert set() < set(collect_tuples(result.links)) <= links


def test_empty_corpus_has_no_components(spark):
    result = jaccard_join(make_corpus(spark, []))
    assert result.documents.isEmpty() and result.links.isEmpty()
