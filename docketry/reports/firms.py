"""Firm reports: growth, retention, carriers, staff and storage.

Rows are aggregated per firm and month before any window function runs, so a window partition has at most one row
per calendar month, regardless of firm size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    transform,
    try_add,
    try_divide,
    try_sum,
    when,
    year,
)

from docketry.functions import json_values as J
from docketry.functions.numbers import to_decimal
from docketry.functions.text import null_to_empty
from docketry.functions.times import month_label, month_number
from docketry.operators.latest import get_latest_per_key, get_top_k_per_key
from docketry.operators.series import fill_gaps
from docketry.plans.cases import parse_case_rows
from docketry.plans.marts import read_uploaded
from docketry.schemas import DOCUMENT_ITEMS
from docketry.sources.tables import read_table
from docketry.storage import materialize


def count_monthly_uploads(uploaded: DataFrame) -> DataFrame:
    """Count uploads per non-null firm and ``month_no`` as ``uploaded``. Months without uploads are omitted."""
    with_firm = uploaded.filter(isnotnull("sending_firm"))
    grouped = with_firm.groupBy(
        "sending_firm", month_number("demand_uploaded_date").alias("month_no")
    )
    return grouped.agg(count("*").alias("uploaded"))


def compute_growth(uploaded: DataFrame) -> DataFrame:
    """Compute monthly growth from each firm's first upload to its last, including months with no uploads."""
    monthly_counts = fill_gaps(
        count_monthly_uploads(uploaded), ["sending_firm"], "month_no"
    )
    firm_window = Window.partitionBy("sending_firm").orderBy("month_no")
    return monthly_counts.select(
        "sending_firm",
        month_label("month_no").alias("month"),
        "uploaded",
        (col("uploaded") - lag("uploaded").over(firm_window)).alias("month_change"),
        try_divide("uploaded", lag("uploaded", 12).over(firm_window)).alias(
            "year_ratio"
        ),
        F.sum("uploaded").over(firm_window.rowsBetween(-11, 0)).alias("trailing_year"),
    )


def firm_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly uploads per firm with month-over-month change, year-over-year ratio and trailing 12-month sum."""
    return compute_growth(read_uploaded(spark, data_dir, "sending_firm"))


def compute_cohort_retention(uploaded: DataFrame) -> DataFrame:
    """Compute firm retention by cohort (month of first upload). Reactivated firms count as active again."""
    first_month = F.min("month_no").over(Window.partitionBy("sending_firm"))
    activity = (
        count_monthly_uploads(uploaded)
        .withColumn("cohort", first_month)
        .groupBy("cohort", (col("month_no") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_firms"), F.sum("uploaded").alias("uploaded"))
        .withColumn(
            "cohort_firms",
            first("active_firms").over(
                Window.partitionBy("cohort").orderBy("months_since")
            ),
        )
    )
    return activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_firms",
        "active_firms",
        "uploaded",
        (col("active_firms") / col("cohort_firms")).alias("retention"),
    )


def firm_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many firms in each monthly cohort have uploads in each subsequent month."""
    return compute_cohort_retention(read_uploaded(spark, data_dir, "sending_firm"))


def get_top_carriers(uploaded: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` carriers per firm and year, breaking ties by ascending name.

    Shares are relative to all demands with a non-null carrier, not just those in the top ``k``.
    """
    group_keys = ["sending_firm", "upload_year"]
    counts = materialize(
        uploaded.dropna(subset=["sending_firm", "recipient_carrier"])
        .groupBy(
            "sending_firm",
            year("demand_uploaded_date").alias("upload_year"),
            "recipient_carrier",
        )
        .agg(count("*").alias("demand_count"))
    )
    top_k = get_top_k_per_key(
        counts,
        group_keys,
        [desc("demand_count"), asc("recipient_carrier")],
        k,
        "carrier_rank",
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("demand_count").alias("total"))
    return top_k.join(totals, group_keys).selectExpr(
        *group_keys,
        "carrier_rank",
        "recipient_carrier",
        "demand_count",
        "demand_count / total AS demand_share",
    )


def top_carriers_per_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each firm's top three carriers per year, with their share of its demands."""
    return get_top_carriers(
        read_uploaded(spark, data_dir, "sending_firm", "recipient_carrier")
    )


def compute_workload(uploaded: DataFrame) -> DataFrame:
    """Count demands per firm and person, by role.

    Names are deduplicated within each demand, collaborators first, so no distinct counts are needed.
    """
    with_team = uploaded.withColumn(
        "team", array_distinct(coalesce("assigned_case_collaborator", array()))
    )
    assignees = array_union("team", array("assigned_attorney", "assigned_case_manager"))
    assignments = with_team.withColumn("team_size", F.size("team")).select(
        "*", posexplode(assignees).alias("place", "person")
    )
    person = col("person")
    return (
        assignments.filter(person != "")
        .groupBy(null_to_empty("sending_firm"), "person")
        .agg(
            count_if(person == col("assigned_attorney")).alias("as_attorney"),
            count_if(person == col("assigned_case_manager")).alias("as_manager"),
            count_if(col("place") < col("team_size")).alias("as_collaborator"),
            count("*").alias("demand_count"),
            count_if(isnull("demand_archived_date")).alias("open_demands"),
        )
    )


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the caseload of each assignee at a firm: demand counts per role, in total and still open."""
    roles = ("assigned_attorney", "assigned_case_manager", "assigned_case_collaborator")
    return compute_workload(read_uploaded(spark, data_dir, "sending_firm", *roles))


def compute_storage_usage(document_lines: DataFrame) -> DataFrame:
    """Compute attachment counts and sizes per environment and customer.

    Attachments are aggregated within each row, so only a few numbers per version are shuffled.
    """

    def parse_file_size(attachment: Column) -> Column:
        return to_decimal(J.as_text(attachment["sourceFileSize"]))

    non_negative_sizes = F.filter(
        transform("attachments", parse_file_size), lambda size: size >= 0
    )
    sizes = array_compact(
        transform(non_negative_sizes, lambda size: size.try_cast("bigint"))
    )
    versions = (
        parse_case_rows(document_lines)
        .filter(isnotnull("document_id"))
        .withColumn("sizes", sizes)
    )
    versions = versions.select(
        "source_env",
        "document_id",
        "version",
        "line_id",
        null_to_empty("customer_id"),
        F.size("attachments").alias("files"),
        F.size("sizes").alias("sized"),
        aggregate("sizes", lit(0).cast("bigint"), try_add).alias("bytes"),
        array_max("sizes").alias("largest"),
    )
    return (
        get_latest_per_key(
            versions, ["source_env", "document_id"], ["version", "line_id"]
        )
        .groupBy("source_env", "customer_id")
        .agg(
            count("*").alias("demand_count"),
            F.sum("files").alias("attachment_count"),
            F.sum(col("files") - col("sized")).alias("unsized_count"),
            # Return null rather than an incorrect total on 64-bit overflow.
            when(count("bytes") == count("*"), try_sum("bytes")).alias("total_bytes"),
            F.max("largest").alias("largest_bytes"),
        )
    )


def attachment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and bytes per customer account, counting only each demand's latest version."""
    return compute_storage_usage(read_table(spark, data_dir, DOCUMENT_ITEMS))
