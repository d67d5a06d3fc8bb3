"""Flatten metadata items, which record a demand's state, into upload, receipt and archive timestamps.

The upload timestamp is rounded to whole seconds and history timestamps are truncated. A status history that is not
an array is ignored. A line is rejected if a history entry is not an object ('bad_history_entry'), or if a receipt
or archive entry has a non-numeric timestamp ('bad_status_time').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    isnull,
    lit,
    transform,
    try_element_at,
    when,
)

from docketry.functions import json_values as J
from docketry.functions.numbers import rounded, truncated
from docketry.functions.reuse import with_columns_no_pushdown
from docketry.plans.outcomes import built, with_outcome
from docketry.schemas import METADATA, METADATA_ITEMS
from docketry.sources.tables import read_table

# The two history statuses that populate a timestamp, and the default for a missing document ID.
RECEIVED = "DocumentReceived"
ARCHIVED = "DocumentArchived"
UNKNOWN_ID = "unknown"

_METADATA_SCHEMA = J.shape(
    "documentId",
    "demandIsDeliverable",
    documentType="string",
    demandTemplateId="string",
    demandTemplatePinnedVersion="string",
    createdTs="string",
    documentStatusHistory=f"array<{J.shape(documentStatus='string', timestamp='string')}>",
)


def _status_timestamps(status: str) -> Column:
    """Return a status's timestamps in array order. Missing ones are skipped and non-numeric ones become null."""
    matching_entries = F.filter(
        "parsed.documentStatusHistory",
        lambda entry: (entry["documentStatus"] == status)
        & entry["timestamp"].isNotNull(),
    )
    return transform(matching_entries, lambda entry: truncated(entry["timestamp"]))


def flatten_metadata(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, the metadata columns, ``received_times`` and ``archived_times`` to every line.

    The last entry for each status is used, even if an earlier entry has a later timestamp. ``pinned_version`` is the
    template version the demand was created with and is only used for reporting.
    """
    parsed_df = with_columns_no_pushdown(
        J.with_parsed_json(lines, "item", _METADATA_SCHEMA),
        received_times=_status_timestamps(RECEIVED),
        archived_times=_status_timestamps(ARCHIVED),
    )
    document_id = col("parsed.documentId")
    flattened_df = parsed_df.withColumns(
        {
            "document_id": when(document_id.isNull(), UNKNOWN_ID).otherwise(
                J.as_text(document_id)
            ),
            "document_type": col("parsed.documentType"),
            "receipt_ack_ts": try_element_at("received_times", lit(-1)),
            "demand_is_deliverable": J.as_boolean(col("parsed.demandIsDeliverable")),
            "demand_template_id": col("parsed.demandTemplateId"),
            # Billing always uses a template's current version, so the pinned version is not loaded.
            "demand_template_pinned_version": lit(None).cast("string"),
            "pinned_version": rounded(col("parsed.demandTemplatePinnedVersion"), "int"),
            "demand_uploaded_ts": rounded(col("parsed.createdTs")),
            "demand_archived_ts": try_element_at("archived_times", lit(-1)),
        }
    )
    reject_reason = when(
        exists("parsed.documentStatusHistory", isnull), "bad_history_entry"
    ).when(
        exists(concat("received_times", "archived_times"), isnull), "bad_status_time"
    )
    return with_outcome(flattened_df, fault=reject_reason)


def parse_metadata_rows(lines: DataFrame) -> DataFrame:
    """Parse metadata lines and return the valid rows."""
    return built(flatten_metadata(lines))


def build_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per valid metadata item, with the timestamps from its status history."""
    return parse_metadata_rows(read_table(spark, data_dir, METADATA_ITEMS)).select(
        "line_id", *METADATA.columns
    )
