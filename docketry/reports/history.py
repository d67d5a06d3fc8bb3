"""Demand history reports: version diffs, status intervals and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_subtract,
)

from docketry.frames import union_all
from docketry.functions import json_values as J
from docketry.functions.numbers import truncated
from docketry.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    from_epoch,
    month_number,
    to_epoch,
)
from docketry.operators.latest import get_min_per_key, get_latest_per_key
from docketry.operators.ordered import PreviousValue, reduce_and_scan, scan_in_order
from docketry.plans.audit import parse_actions
from docketry.plans.cases import parse_case_rows
from docketry.schemas import AUDIT_ITEMS, CASES, DOCUMENT_ITEMS, METADATA_ITEMS
from docketry.sources.tables import read_table, read_tables
from docketry.storage import materialize

TRACKED_COLUMNS = (
    "customer_id",
    "sending_firm",
    "recipient_carrier",
    "claim_number",
    "claim_coverage",
    "loss_state",
    "assigned_attorney",
    "assigned_case_manager",
)

_HISTORY_SCHEMA = J.shape(
    "documentId",
    documentStatusHistory=f"array<{J.shape('documentStatus', timestamp='string')}>",
)


def diff_case_versions(cases: DataFrame) -> DataFrame:
    """Return one row per tracked column that differs between a version and the previous available version."""

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        return get_min_per_key(df, ["document_id", "version"]).select(
            "document_id", "version", struct("version", *TRACKED_COLUMNS).alias("new")
        )

    versioned = cases.dropna(subset=["document_id", "version"]).select(
        *CASES.columns_through(TRACKED_COLUMNS)
    )
    scanned = reduce_and_scan(
        versioned,
        deduplicate_versions,
        ["document_id"],
        ["version"],
        old=PreviousValue("new"),
    )
    version_pairs = scanned.filter(isnotnull("old"))
    fields = [
        struct(
            lit(column).alias("column_name"),
            col("old.version").alias("previous_version"),
            col(f"old.{column}").alias("old_value"),
            col(f"new.{column}").alias("new_value"),
        )
        for column in TRACKED_COLUMNS
    ]
    return version_pairs.select(
        "document_id", "version", inline(array(*fields))
    ).filter("old_value IS DISTINCT FROM new_value")


def case_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns changed in each version of a demand, with their old and new values."""
    return diff_case_versions(read_table(spark, data_dir, CASES))


def build_status_timelines(metadata_lines: DataFrame) -> DataFrame:
    """Build contiguous status intervals from each demand's latest state, processing each history within its row."""

    def parse_entry(entry: Column, position: Column) -> Column:
        status = J.as_string(entry["documentStatus"])
        return struct(
            truncated(entry["timestamp"]).alias("ts"),
            position.alias("position"),
            status.alias("status"),
        )

    entries = transform("parsed.documentStatusHistory", parse_entry)
    demand_keys = ["source_env", "document_id"]
    states = J.with_parsed_json(metadata_lines, "item", _HISTORY_SCHEMA).select(
        "source_env",
        J.as_string(col("parsed.documentId")).alias("document_id"),
        "written_at",
        "line_id",
        sort_array(
            F.filter(
                entries,
                lambda entry: entry["ts"].isNotNull() & entry["status"].isNotNull(),
            )
        ).alias("steps"),
    )
    latest_states = get_latest_per_key(
        states.filter(isnotnull("document_id")), demand_keys, ["written_at", "line_id"]
    )
    transitions = latest_states.withColumn(
        "turns",
        F.filter(
            "steps",
            lambda entry, i: ~entry["status"].eqNullSafe(get("steps", i - 1)["status"]),
        ),
    )
    intervals = transform(
        "turns",
        lambda transition, i: struct(
            (i + 1).alias("step_no"),
            transition["status"].alias("document_status"),
            transition["ts"].alias("valid_from_ts"),
            get("turns", i + 1)["ts"].alias("valid_to_ts"),
        ),
    )
    return transitions.select(*demand_keys, inline(intervals))


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each demand's status history as validity intervals."""
    return build_status_timelines(read_table(spark, data_dir, METADATA_ITEMS))


def join_versions_as_of(audit_lines: DataFrame, document_lines: DataFrame) -> DataFrame:
    """As-of join audit actions to case versions without materializing action-version pairs.

    Saves and actions are unioned and scanned in timestamp order, with saves first on ties.
    """
    demand_keys = ["source_env", "document_id"]
    saves = parse_case_rows(document_lines).select(
        *demand_keys,
        col("saved_ts").alias("action_ts"),
        lit(False).alias("is_action"),
        "version",
        "line_id",
        struct(col("line_id").alias("case_line_id"), "version", "sending_firm").alias(
            "saved"
        ),
    )
    actions = parse_actions(audit_lines).select(
        *demand_keys, "action_ts", lit(True).alias("is_action"), "line_id"
    )
    events = materialize(union_all([saves, actions])).dropna(
        subset=["document_id", "action_ts"]
    )
    scanned = scan_in_order(
        events,
        demand_keys,
        ["action_ts", "is_action", "version", "line_id"],
        held=PreviousValue("saved"),
    )
    return scanned.filter("is_action").select(
        "line_id", "document_id", "action_ts", "held.*"
    )


def audit_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version the user saw for each audit line: the latest one saved at or before the action."""
    return join_versions_as_of(
        *read_tables(spark, data_dir, AUDIT_ITEMS, DOCUMENT_ITEMS)
    )


def compute_arrival_delays(
    audit_lines: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate delays from event time to arrival time per environment and day. Clock skew can make them negative."""
    delay = try_subtract(to_epoch("written_at"), "action_ts")
    is_earlier_month = month_number(from_epoch("action_ts")) < month_number(
        "written_at"
    )
    grouped = parse_actions(audit_lines).groupBy(
        "source_env", day_of("written_at").alias("arrival_day")
    )
    return grouped.agg(
        count("action_ts").alias("line_count"),
        count_if(delay > late_after_seconds).alias("late_lines"),
        count_if(is_earlier_month).alias("earlier_month_lines"),
        F.max(delay).alias("max_delay_seconds"),
    ).filter("line_count > 0")


def late_audit_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit lines that are over a day late or from an earlier month, per arrival day.

    This indicates how long to wait for late-arriving data before invoicing.
    """
    return compute_arrival_delays(read_table(spark, data_dir, AUDIT_ITEMS))
