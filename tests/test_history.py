"""Tests for change log edge cases, using hand-computed expected results. All firms and matters are fictional."""

from collections import Counter

import pytest

from docketry.operators import ordered
from docketry.reports.history import diff_case_versions
from docketry.schemas import CASES
from tests.support import make_df, collect_tuples

CASE_COLUMNS = ("document_id", "version", "matter_name", "sending_firm")
CASE_ROWS = [
    *[
        ("gaps", 1, None, "Acme"),
        ("gaps", 4, None, "acme"),
        ("gaps", 9, "Crash", "acme"),
        ("gaps", None, None, "Bolt"),
    ],
    *[
        ("", -1, None, None),
        ("", 0, None, None),
        ("", 1, None, ""),
        ("", 2, None, None),
    ],
    *[
        ("tied", 1, None, "Acme"),
        ("tied", 2, "Crash", "Bolt"),
        ("tied", 2, None, "Colt"),
    ],
    *[("single", 1, None, "Acme"), (None, 1, None, "Acme"), (None, 2, None, "Bolt")],
]
EXPECTED_CHANGES = [
    ("gaps", 4, "sending_firm", 1, "Acme", "acme"),
    ("", 1, "sending_firm", 0, None, ""),
    ("", 2, "sending_firm", 1, "", None),
    ("tied", 2, "sending_firm", 1, "Acme", "Colt"),
]

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def collect_version_changes(spark, copies: int) -> Counter:
    return collect_tuples(
        diff_case_versions(
            make_df(
                spark,
                CASES,
                [dict(zip(CASE_COLUMNS, row)) for row in CASE_ROWS] * copies,
            )
        )
    )


@pytest.mark.parametrize("copies", [1, 2, 300, 2_000])
def test_changes_for_null_and_tied_rows_are_unaffected_by_duplicates(spark, copies):
    assert collect_version_changes(spark, copies) == Counter(EXPECTED_CHANGES)


def test_no_documents_dropped_when_large_group_count_exceeds_split_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "LARGEST_GROUPS", 1)
    assert collect_version_changes(spark, ordered.SMALL_GROUP_ROWS + 1) == Counter(
        EXPECTED_CHANGES
    )
