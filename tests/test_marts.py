"""Tests for the billing rules, using a small warehouse with hand-computed expected results."""

import pytest

from docketry import schemas
from docketry.plans import marts
from docketry.sources.tables import read_tables
from tests.samples import FEBRUARY, JANUARY
from tests.support import make_df, collect_tuples

INPUT_ROWS_BY_TABLE = {
    schemas.CASES: (
        ("document_id", "version", "sending_firm"),
        [
            ("d1", 1, "Old"),
            ("d1", 2, "Acme"),
            ("d2", 1, "Acme"),
            ("d3", 1, "Acme"),
            ("d4", 9, "Old"),
        ]
        + [
            ("d4", None, "Acme"),
            ("d5", 1, None),
            ("d6", 1, "Bolt"),
            ("d7", 1, "Bolt"),
            ("d7", 1, "Colt"),
        ],
    ),
    schemas.METADATA: (
        (
            "document_id",
            "demand_template_id",
            "demand_uploaded_ts",
            "demand_archived_ts",
        ),
        [
            ("d1", "t1", JANUARY, FEBRUARY),
            ("d2", "t2", JANUARY, FEBRUARY),
            ("d3", "t9", JANUARY, None),
        ]
        + [
            ("d4", "", JANUARY, None),
            ("d5", None, JANUARY, JANUARY),
            ("d7", None, None, FEBRUARY),
        ]
        + [("d8", None, JANUARY, None)],
    ),
    schemas.TEMPLATES: (
        ("template_id", "version", "template_name"),
        [
            ("t1", 1, "Client letter"),
            ("t1", 2, "Standard"),
            ("t2", 1, "Standard"),
            ("t2", 2, "For CLIENTS"),
        ]
        + [("", 1, "Client blank")],
    ),
    schemas.AUDIT: (
        ("document_id", "created_ts", "last_archive_reason", "last_archive_comment"),
        [
            ("d1", 10, "first", "x"),
            ("d1", 20, "settled", None),
            ("d5", None, "ignored", "y"),
        ],
    ),
}


@pytest.fixture
def raw(spark):
    return [
        make_df(spark, table, [dict(zip(columns, row)) for row in rows])
        for table, (columns, rows) in INPUT_ROWS_BY_TABLE.items()
    ]


def test_uploaded_mart_requires_case_and_upload_time_and_excludes_client_or_unknown_templates(
    raw,
):
    uploaded = collect_tuples(
        marts.uploaded_mart(*raw[:3]), "document_id", "sending_firm"
    )
    assert uploaded == dict.fromkeys([("d1", "Acme"), ("d4", "Acme"), ("d5", None)], 1)


def test_archived_mart_uses_latest_timestamped_audit_row(raw):
    archived = collect_tuples(
        marts.archived_mart(*raw),
        "document_id",
        "last_archive_reason",
        "last_archive_comment",
    )
    assert archived == dict.fromkeys(
        [("d1", "settled", ""), ("d5", "", ""), ("d7", "", "")], 1
    )


def test_null_firm_has_separate_upload_and_archive_rows(raw):
    january = [
        ("2025-01", "Acme", 2, 0),
        ("2025-01", None, 1, 0),
        ("2025-01", None, 0, 1),
    ]
    february = [("2025-02", "Acme", 0, 1), ("2025-02", "Bolt", 0, 1)]
    assert collect_tuples(marts.summarize_raw_tables(*raw)) == dict.fromkeys(
        january + february, 1
    )


def test_only_duplicate_audit_rows_cause_join_fanout(raw):
    duplicated_dfs = [df.union(df).repartition(5) for df in raw]
    assert collect_tuples(marts.summarize_raw_tables(*duplicated_dfs)) - collect_tuples(
        marts.summarize_raw_tables(*raw)
    ) == {("2025-02", "Acme", 0, 2): 1}


def test_single_pass_summary_matches_mart_summary(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, *schemas.DEMAND_TABLES)
    mart_summary_df = marts.summarize_marts(
        marts.uploaded_mart(*tables[:3]), marts.archived_mart(*tables)
    )
    assert collect_tuples(marts.summarize_raw_tables(*tables)) == collect_tuples(
        mart_summary_df
    )
