"""Test billing boundary cases against hand-computed results. All firms and clients are fictional."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from docketry.frames import from_records
from docketry.reports.billing import find_resubmissions, roll_up_summary
from docketry.reports.templates import detect_template_drift
from docketry.schemas import (
    CASES,
    DEMANDS_SUMMARY,
    DEMANDS_UPLOADED,
    DOCUMENT_ITEMS,
    METADATA,
    METADATA_ITEMS,
    TEMPLATE_ITEMS,
    TEMPLATES,
)
from tests.samples import JANUARY, make_export_lines, make_metadata_item, template
from tests.support import make_df, settings, collect_tuples


def make_stored_demands(**overrides_by_id: dict) -> dict:
    """Build case and metadata records for Acme demands, uploaded in January unless overridden."""
    defaults = {"document_type": "Demand", "demand_uploaded_ts": JANUARY}
    return {
        CASES: [
            {"document_id": document_id, "version": 1, "sending_firm": "Acme"}
            for document_id in overrides_by_id
        ],
        METADATA: [
            {"document_id": document_id, **defaults, **overrides}
            for document_id, overrides in overrides_by_id.items()
        ],
    }


def make_monthly_export_lines(*items: tuple[int, dict]) -> list[dict]:
    """Build export lines written on the first day of the given months of 2025."""
    months, payloads = zip(*items)
    return [
        line | {"written_at": datetime(2025, month, 1)}
        for line, month in zip(make_export_lines(*payloads), months)
    ]


def test_finds_resubmissions_within_30_days_of_previous_demand(spark):
    offsets = {
        "a": timedelta(),
        "b": timedelta(),
        "c": timedelta(30),
        "d": timedelta(60, 1),
    }
    claim = {"client_name": "Ann", "claim_number": "AB-12"}
    demands = [
        {
            "document_id": document_id,
            "sending_firm": firm,
            "demand_uploaded_date": datetime(2025, 3, 1) + offset,
            **claim,
        }
        for document_id, offset in offsets.items()
        for firm in ("Acme", None)
    ]
    resubmissions_df = find_resubmissions(make_df(spark, DEMANDS_UPLOADED, demands))
    assert collect_tuples(resubmissions_df) == Counter(
        [("b", "a", "Acme", "AB12", 0), ("c", "b", "Acme", "AB12", 30 * 86_400)]
    )


def test_rollup_distinguishes_null_firm_from_all_firm_totals(spark):
    monthly_rows = [
        ("2025-03", "Acme", 1, 0),
        ("2025-04", "Acme", 2, 1),
        ("2025-04", None, 4, 0),
    ]
    summary_df = make_df(
        spark,
        DEMANDS_SUMMARY,
        [dict(zip(DEMANDS_SUMMARY.columns, row)) for row in monthly_rows],
    )
    assert {
        tuple(row[:3]): row.uploaded for row in roll_up_summary(summary_df).collect()
    } == {
        ("firm_quarter", "2025-Q1", "Acme"): 1,
        ("firm_quarter", "2025-Q2", "Acme"): 2,
        ("firm_quarter", "2025-Q2", ""): 4,
        ("firm_year", "2025", "Acme"): 3,
        ("firm_year", "2025", ""): 4,
        ("firm", "", "Acme"): 3,
        ("firm", "", ""): 4,
        ("quarter", "2025-Q1", ""): 1,
        ("quarter", "2025-Q2", ""): 6,
        ("year", "2025", ""): 7,
        ("total", "", ""): 7,
    }


def test_detects_drift_only_for_outdated_pinned_versions(spark):
    name_by_version = {1: "Standard", 2: "Client letter", 4: "For the CLIENT"}
    templates = [
        {"template_id": "t1", "version": version, "template_name": name}
        for version, name in name_by_version.items()
    ]
    demands = [
        {
            "document_id": f"d{version}",
            "demand_template_id": "t1",
            "pinned_version": version,
            "demand_uploaded_ts": JANUARY,
        }
        for version in (None, 1, 2, 3, 4, 5)
    ]
    schema = "document_id string, demand_template_id string, pinned_version int, demand_uploaded_ts long"
    drift_df = detect_template_drift(
        from_records(spark, demands, schema), make_df(spark, TEMPLATES, templates)
    )
    expected = [("d1", "now_excluded"), ("d2", "none"), ("d3", "unknown_pin")]
    assert collect_tuples(drift_df, "document_id", "billing_effect") == Counter(
        expected
    )
