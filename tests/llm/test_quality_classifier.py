"""Test the ordinal quality classifier on held-out documents."""

from collections import Counter

import pytest

from docketry.llm.corpus import read_corpus
from docketry.llm.quality_classifier import TOP_GRADE, fit_grader, labels_to_ratings
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, junk, prose, split, table
from tests.support import collect_tuples

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_text(doc_id: int) -> str:
    """Generate text of grade ``doc_id % 3``: junk (0), prose with placeholder toxic words (1) or clean prose (2)."""
    n_words = 20 + doc_id % 97
    return [
        junk(doc_id, n_words),
        f"{prose(doc_id, n_words)} blarg snorf grubnik",
        prose(doc_id, n_words),
    ][doc_id % 3]


@pytest.fixture(scope="module")
def grader(spark):
    docs_df = make_corpus(
        spark,
        [
            *((doc_id, make_graded_text(doc_id)) for doc_id in range(300)),
            *EDGE_CASE_ROWS,
        ],
    )
    ratings = [
        *((doc_id, doc_id % 3) for doc_id in range(300)),
        (0, 2),
        (1, None),
        (None, 1),
        (9001, 0),
        (777, 2),
    ]
    return fit_grader(docs_df, table(spark, ratings, RATINGS_SCHEMA))


def test_predicts_grades_for_held_out_documents(spark, grader):
    assert grader.model.thresholds[0] < grader.model.thresholds[1]
    for row in grader.grade(
        make_corpus(
            spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(300, 390)]
        ),
        2,
    ).collect():
        assert round(row.expected_grade) == row.doc_id % 3
        assert row.kept == (row.doc_id % 3 == 2) == (row.tail_probability >= 0.5)


def test_select_preserves_columns_and_drops_blank_texts(spark, grader):
    docs_df = make_corpus(spark, [row for row in EDGE_CASE_ROWS if row[0] != 9004])
    assert collect_tuples(grader.select(docs_df, 2)) == collect_tuples(
        docs_df.where("doc_id IS NULL OR doc_id > 9004")
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_rejects_only_blank_texts_when_ratings_are_empty(spark, rows):
    docs_df = make_corpus(spark, rows)
    graded_df = fit_grader(docs_df, table(spark, [], RATINGS_SCHEMA)).grade(docs_df, 2)
    expected = Counter((doc_id, None, bool(split(text))) for doc_id, text in rows)
    assert collect_tuples(graded_df, "doc_id", "expected_grade", "kept") == expected


def test_keeps_clean_and_rejects_toxic_documents_in_held_out_sample(spark, data_root):
    docs_df, labels_df = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    grader = fit_grader(docs_df, labels_to_ratings(labels_df.where("doc_id % 4 != 0")))
    held_out_pdf = (
        grader.grade(docs_df, TOP_GRADE)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    keep_rates = held_out_pdf.groupby(["quality", "toxic"]).kept.mean().to_dict()
    assert (
        keep_rates[1, 0] >= 0.97
        and keep_rates[1, 1] <= 0.1
        and keep_rates[0, 0] <= 0.25
    ), keep_rates
