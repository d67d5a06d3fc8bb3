"""Tests for flattening individual export items, using hand-computed expected results."""

import json

import pytest

from docketry import schemas
from docketry.operators.quality import DataQualityError
from docketry.plans.audit import audit_rows
from docketry.plans.cases import flatten_documents, warnings
from docketry.plans.metadata import flatten_metadata
from docketry.plans.requests import parse_request_rows
from docketry.plans.templates import template_rows
from docketry.sources.report import Report, load_catalog
from tests.samples import (
    make_audit_item,
    make_document_item,
    make_export_lines,
    make_metadata_item,
)
from tests.support import make_df


def flatten_and_collect(spark, flatten, items, *columns):
    rows = (
        flatten(make_df(spark, schemas.DOCUMENT_ITEMS, make_export_lines(*items)))
        .orderBy("line_id")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def omit_key(item: dict, key: str) -> dict:
    return {name: value for name, value in item.items() if name != key}


def test_document_reject_reason_is_first_failed_check(spark):
    expected = [
        (make_document_item(customerId=None), None),
        (make_document_item(demandDetails={"demandResponseRelativeDueDate": []}), None),
        ("[]", "unreadable"),
        (omit_key(make_document_item(version=None), "customerId"), "missing_key"),
        (make_document_item(sendingFirm='{"firmName": "Acme"}'), "missing_key"),
        (make_document_item(version=None, attachments=None), "bad_number"),
        (make_document_item(version=2**31), "bad_number"),
        (
            make_document_item(
                demandDetails={"demandResponseRelativeDueDate": "false"}
            ),
            "bad_number",
        ),
        (make_document_item(attachments=None), "bad_attachment"),
        (
            make_document_item(
                attachments=[{"sourceFileSize": None, "createdTs": 1}, {"createdTs": 1}]
            ),
            "bad_attachment",
        ),
    ]
    items, reasons = zip(*expected)
    assert flatten_and_collect(
        spark, flatten_documents, items, "reject_reason"
    ) == list(reasons)


def test_matter_fields_are_parsed_from_any_encoding(spark):
    matters = [
        {"clientId": "x"},
        {"clientId": {"S": "x"}},
        '{"clientId": 7}',
        {"clientId": {"N": "1"}},
        "{oops",
    ]
    items = [make_document_item(caseManagementMetadata=matter) for matter in matters]
    assert flatten_and_collect(spark, flatten_documents, items, "client_id") == [
        "x",
        "x",
        "7",
        None,
        None,
    ]


def test_assigned_attorney_uses_first_non_empty_person(spark):
    firm_attorneys = [
        {"firstName": "Ann", "lastName": None},
        {"title": "Dr"},
        {"firstName": "\t"},
        {},
        "Ann",
        None,
    ]
    matter = {"attorney": {"firstName": {"S": "Bo"}, "lastName": "Li "}}
    items = [
        make_document_item(
            sendingFirm={"firmName": "", "attorney": attorney},
            caseManagementMetadata=matter,
        )
        for attorney in firm_attorneys
    ]
    names = flatten_and_collect(
        spark, flatten_documents, [*items, make_document_item()], "assigned_attorney"
    )
    assert names == ["Ann", "", "\t", "Bo Li", "Bo Li", "Bo Li", None]


def test_case_managers_are_parsed_from_any_encoding(spark):
    manager = {"firstName": "Bo", "lastName": "Li"}
    managers = [
        manager,
        7,
        {"M": {"firstName": {"S": "Al"}, "lastName": {"S": "Wu"}}},
        {"M": None},
        manager,
        {},
    ]
    encoded_lists = [
        managers,
        {"L": managers},
        json.dumps(managers),
        json.dumps({"L": managers}),
        json.dumps(managers)[:-1],
        None,
    ]
    items = [
        make_document_item(sendingFirm={"firmName": "Acme", "caseManagers": encoded})
        for encoded in encoded_lists
    ]
    names = flatten_and_collect(
        spark, flatten_documents, items, "assigned_case_collaborator"
    )
    assert names == [["Bo Li", "Al Wu", ""]] * 4 + [[], []]


def test_metadata_uses_last_timestamped_history_entry_and_rounds_only_upload_time(
    spark,
):
    items = [
        make_metadata_item(
            uploaded=100.5,
            archived=[300, "200.9", None],
            demandTemplatePinnedVersion="2",
        )
    ]
    columns = (
        "demand_uploaded_ts",
        "demand_archived_ts",
        "demand_template_pinned_version",
    )
    assert flatten_and_collect(spark, flatten_metadata, items, *columns) == [
        (101, 200, None)
    ]


def test_metadata_document_ids_and_reject_reasons(spark):
    items = [
        omit_key(make_metadata_item(), "documentId"),
        make_metadata_item(None),
        make_metadata_item(archived=["soon", 5]),
        make_metadata_item(documentStatusHistory=[1]),
    ]
    assert flatten_and_collect(
        spark, flatten_metadata, items, "document_id", "reject_reason"
    ) == [
        ("unknown", None),
        (None, None),
        ("d1", "bad_status_time"),
        ("d1", "bad_history_entry"),
    ]


def test_invalid_template_version_is_not_reported_as_missing(spark):
    items = [
        {"templateId": "", "templateName": "A", "version": "3d"},
        {"templateName": None},
    ]
    assert flatten_and_collect(
        spark, template_rows, items, "version", "missing_fields"
    ) == [
        (None, []),
        (None, ["templateId", "templateName", "version"]),
    ]


def test_archive_notes_are_extracted_only_from_object_payloads(spark):
    items = [
        make_audit_item(payload={"archiveReason": {"S": "r"}, "archiveComments": "c"}),
        make_audit_item(
            payload={
                "archiveReason": {"z": 1.0, "a": "é"},
                "archiveComments": {"S": None},
            }
        ),
        make_audit_item(payload='{"archiveReason": "r"}', lastArchiveReason="top"),
        make_audit_item(kind="demandarchived"),
    ]
    notes = flatten_and_collect(
        spark, audit_rows, items, "last_archive_reason", "last_archive_comment"
    )
    assert notes == [("r", "c"), ('{"z":1.0,"a":"é"}', None), (None, None)]


def test_columns_are_mapped_by_catalog_for_arbitrary_field_ids(spark):
    rows = [
        {"x.y": {"value": 1}, "9": {"value": "A"}},
        {"9": {"value": "A"}, "X.Y": {"value": "B"}},
    ]
    pages_df = make_df(
        spark,
        schemas.REPORT_PAGES,
        [{"page_id": 1, "response": json.dumps({"data": rows})}],
    )
    report = Report(
        pages_df, {"x.y": "request_id", "9": "firm_name", "X.Y": "firm_name"}
    )
    assert parse_request_rows(report).select("request_id", "firm_name").collect() == [
        (1, "A"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "entries", [[], [{"field_id": "1"}], [{"field_label": "Coverage"}]]
)
def test_empty_or_incomplete_catalog_raises(spark, entries):
    with pytest.raises(DataQualityError, match="catalog"):
        load_catalog(make_df(spark, schemas.REPORT_FIELDS, entries))


def test_number_to_string_conversion_preserves_precision(spark):
    long_number = "1234567890" * 4 + "12"
    expected = {
        "12.50": "12.5",
        "1e3": "1000.0",
        "12345678901234567.25": "12345678901234567.25",
        long_number: long_number,
    }
    items = [
        json.dumps(make_document_item()).replace('"AB-12"', number)
        for number in expected
    ]
    assert flatten_and_collect(spark, flatten_documents, items, "claim_number") == list(
        expected.values()
    )


def test_unparseable_fields_in_accepted_items_produce_warnings(spark):
    # The embedded JSON is intentionally truncated.
    items = [
        make_document_item(),
        make_document_item(caseManagementMetadata='{"clientId": '),
        make_document_item(sendingFirm={"firmName": "Acme", "attorney": 7}),
        make_document_item(version="soon", caseManagementMetadata='{"clientId": '),
    ]
    assert flatten_and_collect(
        spark, warnings, items, "line_id", "field_path", "warning_reason"
    ) == [
        (2, "caseManagementMetadata", "broken_json"),
        (3, "sendingFirm.attorney", "not_an_object"),
    ]
