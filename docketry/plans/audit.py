"""Parse audit items, one per action on a demand. The warehouse loads archive actions; monitoring uses all actions.

The archive reason and comment are read only from ``payload``, and only when it is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    isnotnull,
    isnull,
    when,
)

from docketry.frames import repartition_if_needed
from docketry.functions import json_values as J
from docketry.functions.numbers import rounded, truncated
from docketry.functions.reuse import with_columns_no_pushdown
from docketry.plans.outcomes import built, with_outcome
from docketry.schemas import AUDIT, AUDIT_ITEMS
from docketry.sources.tables import read_table

# Action type values used by the source system.
ARCHIVE_ACTION = "DemandArchived"
SEND_ACTION = "DemandSent"
RECEIVE_ACTION = "DemandReceived"

_ARCHIVE_SCHEMA = J.shape(
    "payload",
    auditRecordId="string",
    documentId="string",
    createdTs="string",
    actionType="string",
)
_ACTION_SCHEMA = J.shape(
    "auditRecordId", "documentId", "actorId", createdTs="string", actionType="string"
)


def _payload_text(key: str) -> Column:
    value = J.get_field(col("parsed.payload"), key)
    unwrapped = J.unwrap_typed_value(value, "S")
    # VARIANT sorts keys, so extract the rare object or array value from the raw line to preserve key order.
    raw_json = when(
        J.get_field(value, "S").isNull(), get_json_object("item", f"$.payload.{key}")
    ).otherwise(get_json_object("item", f"$.payload.{key}.S"))
    is_nested = J.json_type_of(unwrapped).isin("object", "array")
    return coalesce(
        J.as_string(unwrapped), when(is_nested, raw_json), J.as_text(unwrapped)
    )


def flatten_audit(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, the audit columns and ``has_payload`` to every line. Non-archive actions are marked skipped."""
    flattened_df = J.with_parsed_json(lines, "item", _ARCHIVE_SCHEMA).withColumns(
        {
            "audit_record_id": col("parsed.auditRecordId"),
            "document_id": col("parsed.documentId"),
            "created_ts": rounded(col("parsed.createdTs")),
            "action_type": col("parsed.actionType"),
            "last_archive_reason": _payload_text("archiveReason"),
            "last_archive_comment": _payload_text("archiveComments"),
            "has_payload": J.is_non_empty_object(col("parsed.payload")),
        }
    )
    return with_outcome(flattened_df, wanted=col("action_type") == ARCHIVE_ACTION)


def audit_rows(lines: DataFrame) -> DataFrame:
    """Parse archive actions into audit rows. A text prefilter drops most other lines before parsing."""
    return built(
        flatten_audit(lines.filter(J.may_contain_word(col("item"), ARCHIVE_ACTION)))
    )


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse readable lines of any action type, adding ``action_type`` and ``action_ts`` in whole seconds.

    ``audit_record_id``, ``document_id`` and ``actor_id`` are null unless the source value is a JSON string.
    """
    parsed_df = J.with_parsed_json(
        repartition_if_needed(lines), "item", _ACTION_SCHEMA
    ).filter(isnotnull("parsed"))
    return parsed_df.withColumns(
        {
            "audit_record_id": J.as_string(col("parsed.auditRecordId")),
            "document_id": J.as_string(col("parsed.documentId")),
            "actor_id": J.as_string(col("parsed.actorId")),
            "action_type": col("parsed.actionType"),
            "action_ts": truncated(col("parsed.createdTs")),
        }
    ).drop("item", "parsed")


def build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per 'DemandArchived' line, with the archive reason and comment used by the marts."""
    return audit_rows(read_table(spark, data_dir, AUDIT_ITEMS)).select(
        "line_id", *AUDIT.columns
    )


def misplaced_archive_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive actions whose reason is misplaced and loads as null, so they can be fixed at the source."""
    missing_reason_df = audit_rows(read_table(spark, data_dir, AUDIT_ITEMS)).filter(
        isnull("last_archive_reason")
    )
    parsed_df = J.with_parsed_json(
        missing_reason_df, "item", J.shape("payload", "lastArchiveReason")
    )
    reason_by_location = {
        "top_level": col("parsed.lastArchiveReason"),
        "payload_as_text": J.read_or_decode(
            col("parsed.payload"), lambda payload: J.get_field(payload, "archiveReason")
        ),
    }
    reasons_df = with_columns_no_pushdown(
        parsed_df,
        **{
            location: J.scalar_text(value)
            for location, value in reason_by_location.items()
        },
    ).unpivot(
        ["line_id", "source_env", "document_id"],
        list(reason_by_location),
        "found_in",
        "stated_reason",
    )
    return reasons_df.filter(col("stated_reason") != "")
