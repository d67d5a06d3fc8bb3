"""Flatten document items, one per saved version of a demand, into case rows.

A line is rejected with the first reason that applies:

    unreadable      it is not a single JSON object
    missing_key     one of ``REQUIRED_KEYS`` is missing; a type-wrapped or JSON-encoded parent counts as having no keys
    bad_number      its version or save time is not numeric, or its deadline is neither numeric nor in ``NO_DEADLINE_VALUES``
    bad_attachment  its attachments are not an array of objects with a size key and a numeric timestamp

Optional fields are parsed leniently: the matter and the case manager list may be JSON-encoded strings, scalars may
have an ``S`` type wrapper, and unparseable values are treated as missing. ``warnings`` reports the unparseable ones.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exists,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_filter,
    posexplode_outer,
    size,
    to_json,
    when,
)

from docketry.frames import repartition_if_needed
from docketry.functions import json_values as J
from docketry.functions.numbers import rounded, truncated
from docketry.functions.people import (
    distinct_names,
    first_person,
    listed_people,
    person_name,
    person_of,
)
from docketry.functions.reuse import with_columns_no_pushdown
from docketry.functions.text import trim_end
from docketry.plans.outcomes import built, filter_invalid_lines, with_outcome
from docketry.schemas import CASES, DOCUMENT_ITEMS, REJECTS
from docketry.sinks.warehouse import Warehouse
from docketry.sources.tables import read_table

# Mappings from case columns to source JSON keys.
CLAIM_KEYS = {
    "claim_coverage": "claimCoverage",
    "claim_number": "claimNumber",
    "loss_state": "lossState",
}
MATTER_KEYS = {
    "related_insurance_id": "relatedInsuranceId",
    "client_id": "clientId",
    "matter_id": "matterId",
    "matter_tech_id": "matterTechId",
    "matter_name": "matterName",
}
PERSON_KEYS = {
    "client_name": "claimant",
    "assigned_case_manager": "primaryContact",
    "assigned_attorney": "attorney",
}

# Keys that must be present in every item. Their values may be null.
REQUIRED_KEYS = (
    "documentId",
    "customerId",
    "version",
    "createdTs",
    "attachments",
    "sendingFirm.firmName",
    "claimInfo.claimCoverage",
    "claimInfo.claimNumber",
    "recipientCarrier.carrierCommonName",
    "demandDetails.demandResponseRelativeDueDate",
)

# JSON values that mean a demand has no deadline.
NO_DEADLINE_VALUES = ("null", "false", '""', "[]", "{}")
# JSON values treated as empty in person and person list fields.
FALSY_JSON_VALUES = (*NO_DEADLINE_VALUES, "0", "0.0", "-0.0")

_DOCUMENT_SCHEMA = J.shape(
    "documentId",
    "customerId",
    "version",
    "createdTs",
    "attachments",
    "caseManagementMetadata",
    demandDetails=J.shape("demandResponseRelativeDueDate"),
    recipientCarrier=J.shape("carrierCommonName"),
    claimInfo=J.shape(*CLAIM_KEYS.values(), *PERSON_KEYS.values()),
    sendingFirm=J.shape("firmName", "caseManagers", *PERSON_KEYS.values()),
)
_MATTER_SCHEMA = J.shape(*MATTER_KEYS.values(), *PERSON_KEYS.values())
_ATTACHMENTS_SCHEMA = f"array<{J.shape('sourceFileSize', 'createdTs')}>"


def _parsed_field(path: str) -> Column:
    return col(f"parsed.{path}")


def _parsed_text(path: str) -> Column:
    return J.as_text(_parsed_field(path))


@cache
def _reject_reason() -> Column:
    """Return the first reject reason that applies to a parsed item, or null if it is valid."""
    missing_key = reduce(or_, (_parsed_field(path).isNull() for path in REQUIRED_KEYS))
    deadline = _parsed_field("demandDetails.demandResponseRelativeDueDate")
    bad_deadline = ~J.is_numeric(deadline) & ~to_json(deadline).isin(
        *NO_DEADLINE_VALUES
    )
    bad_attachment = exists(
        "attachments",
        lambda attachment: attachment["sourceFileSize"].isNull()
        | ~J.is_numeric(attachment["createdTs"]),
    )
    return (
        when(missing_key, "missing_key")
        .when(
            isnull("version")
            | ~J.is_numeric(_parsed_field("createdTs"))
            | bad_deadline,
            "bad_number",
        )
        .when(coalesce(bad_attachment, lit(True)), "bad_attachment")
    )


@cache
def _build_projections() -> list[dict[str, Column]]:
    """Return the projections that derive the case columns, in dependency order. Cached as they are slow to build."""
    decoded_columns = {
        "matter": J.read_or_decode(
            _parsed_field("caseManagementMetadata"),
            lambda value: J.try_cast_variant(value, _MATTER_SCHEMA),
        ),
        "managers": J.read_or_decode(
            _parsed_field("sendingFirm.caseManagers"), listed_people
        ),
    }
    person_columns = {
        column: first_person(
            _parsed_field(f"sendingFirm.{key}"),
            _parsed_field(f"claimInfo.{key}"),
            col(f"matter.{key}"),
        )
        for column, key in PERSON_KEYS.items()
    }
    output_columns = {
        "document_id": _parsed_text("documentId"),
        "customer_id": _parsed_text("customerId"),
        "version": rounded(_parsed_text("version"), "int"),
        "sending_firm": trim_end(_parsed_text("sendingFirm.firmName")),
        "recipient_carrier": _parsed_text("recipientCarrier.carrierCommonName"),
        **{
            column: J.scalar_text(_parsed_field(f"claimInfo.{key}"))
            for column, key in CLAIM_KEYS.items()
        },
        **{
            column: J.scalar_text(col(f"matter.{key}"))
            for column, key in MATTER_KEYS.items()
        },
        **{column: person_name(col(column)) for column in PERSON_KEYS},
        "assigned_case_collaborator": distinct_names(col("managers")),
        "saved_ts": truncated(_parsed_text("createdTs")),
        "days_to_respond": _parsed_text("demandDetails.demandResponseRelativeDueDate"),
        "attachments": J.try_cast_variant(
            _parsed_field("attachments"), _ATTACHMENTS_SCHEMA
        ),
    }
    return [decoded_columns, person_columns, output_columns]


def flatten_documents(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` and the 17 case columns to every line.

    Also adds three reporting columns, which Spark prunes unless they are selected: ``saved_ts``, ``attachments``
    and ``days_to_respond`` (as a string).
    """
    return with_outcome(
        _with_case_columns(lines).drop("matter", "managers"), fault=_reject_reason()
    )


def _with_case_columns(lines: DataFrame) -> DataFrame:
    parsed_df = J.with_parsed_json(
        repartition_if_needed(lines), "item", _DOCUMENT_SCHEMA
    )
    for projection in _build_projections():
        parsed_df = parsed_df.withColumns(projection)
    return parsed_df


def warnings(lines: DataFrame) -> DataFrame:
    """Return one warning for each populated but unparseable optional field in an otherwise valid line."""

    def is_malformed_json(value: Column) -> Column:
        return J.as_string(value).isNotNull() & J.parse_embedded_json(value).isNull()

    def is_truthy(value: Column) -> Column:
        return ~to_json(value).isin(*FALSY_JSON_VALUES)

    matter = _parsed_field("caseManagementMetadata")
    managers = _parsed_field("sendingFirm.caseManagers")
    bad_list_reason = when(is_malformed_json(managers), "broken_json").otherwise(
        "not_a_list"
    )
    bad_entry_reason = when(
        exists("managers", lambda entry: person_of(entry).isNull()), "bad_entry"
    )
    reasons = {
        "caseManagementMetadata": when(
            isnull("matter") & J.as_text(matter).isNotNull(),
            when(is_malformed_json(matter), "broken_json").otherwise("not_an_object"),
        ),
        "sendingFirm.caseManagers": when(isnotnull("managers"), bad_entry_reason).when(
            is_truthy(managers), bad_list_reason
        ),
    }
    parent_columns = {
        "sendingFirm": "parsed.sendingFirm",
        "claimInfo": "parsed.claimInfo",
        "caseManagementMetadata": "matter",
    }
    for parent, key in product(parent_columns, PERSON_KEYS.values()):
        person = col(f"{parent_columns[parent]}.{key}")
        reasons[f"{parent}.{key}"] = when(
            ~J.is_object(person) & is_truthy(person), "not_an_object"
        )

    reason_map = create_map(
        *(column for path, reason in reasons.items() for column in (lit(path), reason))
    )
    flagged_df = with_columns_no_pushdown(
        _with_case_columns(lines),
        found=map_filter(reason_map, lambda _, reason: reason.isNotNull()),
    )
    valid_line_warnings = when(
        (size("found") > 0) & _reject_reason().isNull(), col("found")
    )
    warnings_df = flagged_df.select(
        "line_id",
        "source_env",
        explode_outer(valid_line_warnings).alias("field_path", "warning_reason"),
    )
    return warnings_df.filter(isnotnull("field_path"))


def parse_case_rows(lines: DataFrame) -> DataFrame:
    """Parse document lines and return the valid case rows."""
    return built(flatten_documents(lines))


def build_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed case row per valid document item."""
    return parse_case_rows(read_table(spark, data_dir, DOCUMENT_ITEMS)).select(
        "line_id", *CASES.columns
    )


def case_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected document lines and their reasons, read back from a rejects table that stores the raw text."""
    rejects_df = filter_invalid_lines(
        flatten_documents(read_table(spark, data_dir, DOCUMENT_ITEMS))
    )
    release = Warehouse.scratch(spark).release()
    release.replace(REJECTS, rejects_df.withColumn("table_name", lit(CASES.short_name)))
    return (
        release.publish("case_rejects")
        .read(REJECTS)
        .select("line_id", "source_env", "reject_reason")
    )


def case_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the path and warning reason of each unparseable field in document lines that still load."""
    return warnings(read_table(spark, data_dir, DOCUMENT_ITEMS))


def case_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's client, case manager and attorney from the firm, falling back to the claim, then the matter."""
    return parse_case_rows(read_table(spark, data_dir, DOCUMENT_ITEMS)).select(
        "line_id", *PERSON_KEYS
    )


def case_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's distinct case managers, numbered in their original order."""
    cases = parse_case_rows(read_table(spark, data_dir, DOCUMENT_ITEMS))
    collaborators = cases.select(
        "line_id",
        posexplode_outer("assigned_case_collaborator").alias("position", "name"),
    )
    return collaborators.filter(isnotnull("position")).select(
        "line_id",
        (col("position") + 1).alias("ordinal"),
        col("name").alias("collaborator"),
    )
