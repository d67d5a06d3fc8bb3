"""Data integrity reports: duplicate keys, orphaned ids, unbilled demands and business rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from docketry.frames import union_all
from docketry.functions.numbers import nan_to_null
from docketry.functions.text import null_to_empty
from docketry.functions.times import day_of, from_epoch, month_of
from docketry.operators.quality import any_null, matching_condition_names
from docketry.plans import marts
from docketry.schemas import AUDIT, CASES, DEMAND_TABLES, METADATA, REQUESTS, TEMPLATES
from docketry.sources.tables import read_table, read_tables

# These keys are expected to be unique, but uniqueness is not enforced at load time.
NATURAL_KEYS = {
    CASES: {"case_version": ("document_id", "version")},
    METADATA: {"metadata_document": ("document_id",)},
    TEMPLATES: {"template_version": ("template_id", "version")},
    AUDIT: {
        "audit_record": ("audit_record_id",),
        "audit_time": ("document_id", "created_ts"),
    },
}


def repeated_keys(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the duplicate values of each named key, with total and distinct row counts.

    Rows are compared by SHA-256 digest to avoid shuffling long comments.
    """
    key_structs = [
        struct(
            lit(name).alias("key_name"),
            when(~any_null(columns), concat_ws("|", *columns)).alias("key_value"),
        )
        for name, columns in keys.items()
    ]
    digest = unhex(sha2(to_json(struct(*rows.columns)), 256))
    return (
        rows.withColumn("digest", digest)
        .select("digest", inline(array(*key_structs)))
        .filter(isnotnull("key_value"))
        .groupBy("key_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("digest").alias("distinct_rows"),
        )
        .filter("row_count > 1")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys in the stored tables; ``distinct_rows`` above 1 indicates conflicting rows."""
    tables = read_tables(spark, data_dir, *NATURAL_KEYS)
    return union_all(map(repeated_keys, tables, NATURAL_KEYS.values()))


def find_orphaned_ids(
    cases: DataFrame, metadata: DataFrame, templates: DataFrame, audit: DataFrame
) -> DataFrame:
    """Find ids that are missing from the table they reference. All four document rules share one aggregation."""
    references = union_all(
        [
            cases.selectExpr("document_id", "true AS cases"),
            metadata.selectExpr(
                "document_id",
                "true AS metadata",
                "demand_archived_ts IS NOT NULL AS archived",
            ),
            audit.selectExpr("document_id", "true AS audit"),
        ]
    ).filter(isnotnull("document_id"))
    counts = references.groupBy("document_id").agg(
        *(count_if(flag).alias(flag) for flag in references.columns[1:])
    )
    rules = {
        "case_without_metadata": ("cases", "metadata"),
        "metadata_without_case": ("metadata", "cases"),
        "audit_without_case": ("audit", "cases"),
        "archived_without_audit": ("archived", "audit"),
    }
    violations = [
        struct(
            lit(rule).alias("rule_name"),
            col("document_id").alias("id_value"),
            when(col(target) == 0, col(source)).alias("row_count"),
        )
        for rule, (source, target) in rules.items()
    ]
    unknown_templates = (
        metadata.filter(col("demand_template_id") != "")
        .groupBy(
            lit("unknown_template").alias("rule_name"),
            col("demand_template_id").alias("id_value"),
        )
        .agg(count("*").alias("row_count"))
        .join(
            templates.select(col("template_id").alias("id_value")).distinct(),
            "id_value",
            "left_anti",
        )
    )
    return (
        counts.select(inline(array(*violations)))
        .filter("row_count > 0")
        .unionByName(unknown_templates)
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity in the raw layer and report orphaned document and template ids."""
    return find_orphaned_ids(*read_tables(spark, data_dir, *DEMAND_TABLES))


def classify_billing_status(
    cases: DataFrame, metadata: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return every known document with its firm, upload ``month`` and first exclusion reason (null if billed)."""
    firms = marts.get_current_cases(cases, ["sending_firm"]).selectExpr(
        "document_id", "sending_firm", "true AS has_case"
    )
    upload_states = metadata.groupBy("document_id").agg(
        marts.state_at(marts.UPLOADED_TS).alias("upload")
    )
    upload_states = upload_states.selectExpr(
        "document_id", "upload.*", "true AS has_metadata"
    )
    documents = marts.with_client_level(
        firms.join(upload_states, "document_id", "full"), templates
    )
    reason = (
        when(isnull("has_case"), "no_case")
        .when(isnull("has_metadata"), "no_metadata")
        .when(isnull(marts.UPLOADED_TS), "no_upload_time")
        .when(marts.is_billable(), None)
        .when(isnull("client_level"), "unknown_template")
        .otherwise("client_template")
    )
    month = month_of(from_epoch(marts.UPLOADED_TS))
    return documents.select(
        "document_id",
        reason.alias("exclusion_reason"),
        "sending_firm",
        month.alias("month"),
    )


def demand_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unbilled documents, each with the first billing rule it fails."""
    billing_status = classify_billing_status(
        *read_tables(spark, data_dir, CASES, METADATA, TEMPLATES)
    )
    return billing_status.filter(isnotnull("exclusion_reason")).drop("month")


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total uploads with billed uploads per month and firm, to help answer invoice queries."""
    billing_status = classify_billing_status(
        *read_tables(spark, data_dir, CASES, METADATA, TEMPLATES)
    )
    reason = col("exclusion_reason")
    return (
        billing_status.filter(isnotnull("month"))
        .groupBy("month", null_to_empty("sending_firm"))
        .agg(
            count("*").alias("uploads"),
            *(
                count_if(reason == code).alias(code)
                for code in ("no_case", "unknown_template", "client_template")
            ),
            count_if(reason.isNull()).alias("billed"),
        )
    )


def report_audit_ties(
    cases: DataFrame, metadata: DataFrame, templates: DataFrame, audit: DataFrame
) -> DataFrame:
    """Find documents with tied latest audit rows. If ``distinct_notes`` is 1, the rows are safe to deduplicate."""
    note_count = count_distinct(
        null_to_empty("last_archive_reason"), null_to_empty("last_archive_comment")
    )
    tied_rows = marts.get_latest_audit_rows(audit).filter("tied_rows > 1")
    ties = tied_rows.groupBy("document_id", "created_ts", "tied_rows").agg(
        note_count.alias("distinct_notes")
    )
    billable = marts.get_billable_demands(
        cases, metadata, templates, marts.ARCHIVED_TS, ["document_id"]
    )
    return ties.join(
        billable.withColumn("blocks_now", lit(True)), "document_id", "left"
    ).fillna({"blocks_now": False})


def refresh_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents whose tied audit rows block the mart refresh, or will once they are billed as archived."""
    return report_audit_ties(*read_tables(spark, data_dir, *DEMAND_TABLES))


def _request_rules() -> dict[str, Column]:
    """Return each rule's violation condition. NaN is converted to null because Spark orders it above all numbers."""
    created_at = col("request_created_datetime")
    verified_at = coalesce("verify_close_datetime_overide", "verify_close_datetime")
    contact_attempts = nan_to_null("number_of_attempted_calls") + nan_to_null(
        "number_of_attempted_emails"
    )
    return {
        "closed_before_created": col("customer_close_datetime") < created_at,
        "verify_order": verified_at < col("verify_start_datetime"),
        "set_up_order": col("claim_set_up_close_date") < col("claim_set_up_start_date"),
        "loss_after_request": col("date_of_loss") > day_of(created_at),
        "bi_limits": nan_to_null("bi_per_person_limit")
        > nan_to_null("bi_per_occurrence_limit"),
        "um_limits": nan_to_null("um_per_person_limits")
        > nan_to_null("um_per_occurrence_limit"),
        "attempt_sum": nan_to_null("number_of_attempts") != contact_attempts,
    }


def find_rule_violations(requests: DataFrame) -> DataFrame:
    """Return one row per request and violated rule. A rule with a null operand does not count as violated."""
    return requests.select(
        "request_id",
        explode(matching_condition_names(_request_rules())).alias("rule_name"),
    )


def request_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request data entry errors, such as a close date before the start or a per-person limit above the total."""
    return find_rule_violations(read_table(spark, data_dir, REQUESTS))
