"""Factories for valid source records that tests can override. All names and numbers are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from docketry import schemas
from docketry.jobs.request_ingest import EXPECTED_COLUMNS
from docketry.schemas import Table

JANUARY = 1_736_899_200
FEBRUARY = 1_739_577_600
MARCH = 1_741_996_800

FIELDS = [
    {"field_id": str(field_id), "field_label": column.replace("_", " ")}
    for field_id, column in enumerate(["request_id", *EXPECTED_COLUMNS])
]


def make_document_item(
    document_id: str | None = "d1", firm: str = "Acme", **overrides
) -> dict:
    return {
        "documentId": document_id,
        "customerId": "c1",
        "version": 1,
        "createdTs": JANUARY,
        "attachments": [],
        "demandDetails": {"demandResponseRelativeDueDate": 30},
        "recipientCarrier": {"carrierCommonName": "North"},
        "claimInfo": {"claimCoverage": "BI", "claimNumber": "AB-12"},
        "sendingFirm": {"firmName": firm},
        **overrides,
    }


def make_metadata_item(
    document_id: str | None = "d1",
    uploaded: float = JANUARY,
    archived: list | None = None,
    **overrides,
) -> dict:
    history = [
        {"documentStatus": "DocumentArchived", "timestamp": archived_ts}
        for archived_ts in archived or []
    ]
    return {
        "documentId": document_id,
        "documentType": "Demand",
        "createdTs": uploaded,
        "documentStatusHistory": history,
        **overrides,
    }


def make_audit_item(
    record_id: str | None = "a1",
    created_ts: int = FEBRUARY,
    kind: str = "DemandArchived",
    **overrides,
) -> dict:
    return {
        "auditRecordId": record_id,
        "documentId": "d1",
        "createdTs": created_ts,
        "actionType": kind,
        "actorId": "u1",
        **overrides,
    }


def template(name: str = "Standard", version: int = 1) -> dict:
    return {"templateId": "t1", "templateName": name, "version": version}


def make_export_lines(*items: dict | str) -> list[dict]:
    """Wrap items as production export lines, with line IDs starting at 1."""
    return [
        {
            "line_id": line_id,
            "source_env": "prod",
            "scan_segment": 0,
            "written_at": datetime(2025, 3, 1),
            "item": item if isinstance(item, str) else json.dumps(item),
        }
        for line_id, item in enumerate(items, start=1)
    ]


def pages(*request_ids: int | None) -> list[dict]:
    """Build a single report page with one row per request ID."""
    blank_fields = {field["field_id"]: {"value": ""} for field in FIELDS}
    response = json.dumps(
        {
            "data": [
                blank_fields | {"0": {"value": request_id}}
                for request_id in request_ids
            ]
        }
    )
    return [
        {
            "page_id": 1,
            "source_env": "prod",
            "fetched_at": datetime(2025, 3, 1),
            "response": response,
        }
    ]


def make_valid_sources() -> dict[Table, list[dict]]:
    """Build source records in which Acme uploads two demands in January and archives one in February."""
    return {
        schemas.DOCUMENT_ITEMS: make_export_lines(
            make_document_item("d1"),
            make_document_item("d2"),
            make_document_item("d3", version="soon"),
        ),
        schemas.METADATA_ITEMS: make_export_lines(
            make_metadata_item("d1", archived=[FEBRUARY]),
            make_metadata_item("d2", demandTemplateId="t1"),
        ),
        schemas.TEMPLATE_ITEMS: make_export_lines(template()),
        schemas.AUDIT_ITEMS: make_export_lines(
            make_audit_item(), make_audit_item("a2", kind="DemandViewed")
        ),
        schemas.REPORT_PAGES: pages(1, 2),
        schemas.REPORT_FIELDS: FIELDS,
    }


EXPECTED_SUMMARY = {("2025-01", "Acme", 2, 0): 1, ("2025-02", "Acme", 0, 1): 1}
