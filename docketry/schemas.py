"""Schemas and constraints for every table that the jobs read or publish."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: schema, constraints and storage layout.

    ``required`` columns must be non-null and ``key`` values must be unique; Parquet enforces neither, so
    the jobs validate both before publishing. ``split_by`` is the partition column: each partition is stored
    in its own folder and can be replaced independently. Each file is sorted by the columns in ``order``.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    split_by: str | None = None
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix."""
        return self.name.rpartition(".")[2]

    def columns_through(self, selected_columns: Iterable[str]) -> list[str]:
        """Return the columns in schema order, up to and including the last selected column."""
        return self.columns[
            : max(self.columns.index(column) for column in selected_columns) + 1
        ]


LAYERS = ("raw", "curated", "analytics")

_EXPORT_LINE_TYPES = {
    "line_id": "bigint",
    "source_env": "string",
    "scan_segment": "int",
    "written_at": "timestamp_ntz",
    "item": "string",
}
DOCUMENT_ITEMS = Table("document_items", _EXPORT_LINE_TYPES)
METADATA_ITEMS = Table("metadata_items", _EXPORT_LINE_TYPES)
TEMPLATE_ITEMS = Table("template_items", _EXPORT_LINE_TYPES)
AUDIT_ITEMS = Table("audit_items", _EXPORT_LINE_TYPES)
EXPORTS = (DOCUMENT_ITEMS, METADATA_ITEMS, TEMPLATE_ITEMS, AUDIT_ITEMS)

REPORT_PAGES = Table(
    "report_pages",
    {
        "page_id": "bigint",
        "source_env": "string",
        "fetched_at": "timestamp_ntz",
        "response": "string",
    },
)
REPORT_FIELDS = Table(
    "report_fields",
    {"field_id": "string", "field_label": "string"},
    required=("field_id", "field_label"),
)

CASES = Table(
    "raw.cases",
    {
        "document_id": "string",
        "customer_id": "string",
        "version": "int",
        "matter_tech_id": "string",
        "matter_name": "string",
        "claim_coverage": "string",
        "claim_number": "string",
        "loss_state": "string",
        "sending_firm": "string",
        "recipient_carrier": "string",
        "assigned_attorney": "string",
        "assigned_case_collaborator": "array<string>",
        "assigned_case_manager": "string",
        "client_id": "string",
        "client_name": "string",
        "matter_id": "string",
        "related_insurance_id": "string",
    },
)

METADATA = Table(
    "raw.metadata",
    {
        "document_id": "string",
        "document_type": "string",
        "receipt_ack_ts": "bigint",
        "demand_is_deliverable": "boolean",
        "demand_template_id": "string",
        "demand_template_pinned_version": "string",
        "demand_uploaded_ts": "bigint",
        "demand_archived_ts": "bigint",
    },
    required=("document_id", "document_type"),
)

TEMPLATES = Table(
    "raw.templates",
    {
        "template_id": "string",
        "template_name": "string",
        "version": "int",
        "default_demand_config": "string",
    },
    required=("template_id", "template_name", "version"),
)

AUDIT = Table(
    "raw.audit",
    {
        "audit_record_id": "string",
        "document_id": "string",
        "created_ts": "bigint",
        "action_type": "string",
        "last_archive_reason": "string",
        "last_archive_comment": "string",
    },
    required=("audit_record_id", "document_id"),
)

# Column names are derived from the report's field labels, including their misspellings.
REQUESTS = Table(
    "raw.requests",
    {
        "request_id": "bigint",
        "request_created_datetime": "timestamp_ntz",
        "bi_per_person_limit": "double",
        "accident_state": "string",
        "bi_per_occurrence_limit": "double",
        "pd_limit": "double",
        "property_adjuster_name": "string",
        "number_of_claimants": "double",
        "request_type": "string",
        "claim_set_up_status": "string",
        "claim_set_up_assignee": "string",
        "liability_status": "string",
        "verify_adjuster_name": "string",
        "verify_request_status": "string",
        "firm_name": "string",
        "verify_start_datetime": "timestamp_ntz",
        "claim_set_up_start_date": "date",
        "um_per_person_limits": "double",
        "claim_set_up_close_date": "date",
        "reporting_carrier": "string",
        "reporting_policy_number": "string",
        "reporting_insured": "string",
        "reporting_claim_number": "string",
        "request_status": "string",
        "um_stacking": "string",
        "customer_close_datetime": "timestamp_ntz",
        "date_of_loss": "date",
        "exclude_from_reporting": "boolean",
        "duplicateexclusion_comments": "string",
        "duplicate_request": "boolean",
        "verify_close_datetime_overide": "timestamp_ntz",
        "firm_contact_name": "string",
        "created_previous_business_day": "boolean",
        "claim_days_to_close": "double",
        "injury_adjuster_name": "string",
        "verify_close_datetime": "timestamp_ntz",
        "verify_time_open": "double",
        "verify_assignee": "string",
        "documentation_status": "string",
        "number_of_attempts": "double",
        "number_of_attempted_calls": "double",
        "number_of_attempted_emails": "double",
        "coverage_status": "string",
        "client_names": "string",
        "um_per_occurrence_limit": "double",
        "coverage": "string",
    },
    required=("request_id",),
    key=("request_id",),
)

# The request columns that hold policy limits in dollars.
POLICY_LIMITS = (
    "bi_per_person_limit",
    "bi_per_occurrence_limit",
    "pd_limit",
    "um_per_person_limits",
    "um_per_occurrence_limit",
)

REJECTS = Table(
    "raw.rejects",
    {
        "table_name": "string",
        "line_id": "bigint",
        "source_env": "string",
        "reject_reason": "string",
        "item": "string",
    },
)

DEMANDS_ARCHIVED = Table(
    "curated.demands_archived",
    {
        "demand_archived_date": "timestamp_ntz",
        "document_id": "string",
        "sending_firm": "string",
        "matter_name": "string",
        "client_name": "string",
        "recipient_carrier": "string",
        "claim_number": "string",
        "claim_coverage": "string",
        "loss_state": "string",
        "assigned_attorney": "string",
        "assigned_case_manager": "string",
        "last_archive_reason": "string",
        "last_archive_comment": "string",
    },
    key=("document_id", "demand_archived_date"),
)

DEMANDS_UPLOADED = Table(
    "curated.demands_uploaded",
    {
        "sending_firm": "string",
        "document_id": "string",
        "demand_uploaded_date": "timestamp_ntz",
        "demand_archived_date": "timestamp_ntz",
        "matter_name": "string",
        "client_name": "string",
        "recipient_carrier": "string",
        "claim_number": "string",
        "claim_coverage": "string",
        "loss_state": "string",
        "assigned_case_manager": "string",
        "matter_client_id": "string",
        "assigned_attorney": "string",
        "assigned_case_collaborator": "array<string>",
    },
    key=("document_id", "demand_uploaded_date"),
)

CURATED_REQUESTS = replace(REQUESTS, name="curated.requests")

DEMANDS_SUMMARY = Table(
    "analytics.demands_summary",
    {
        "month": "string",
        "sending_firm": "string",
        "uploaded": "bigint",
        "archived": "bigint",
    },
    key=("month", "sending_firm"),
    split_by="month",
)

DEMAND_TABLES = (CASES, METADATA, TEMPLATES, AUDIT)
RAW_TABLES = (*DEMAND_TABLES, REQUESTS)
MARTS = (DEMANDS_ARCHIVED, DEMANDS_UPLOADED, CURATED_REQUESTS, DEMANDS_SUMMARY)
MART_INPUTS = {
    DEMANDS_ARCHIVED: DEMAND_TABLES,
    DEMANDS_UPLOADED: (CASES, METADATA, TEMPLATES),
    CURATED_REQUESTS: (REQUESTS,),
    DEMANDS_SUMMARY: DEMAND_TABLES,
}
