"""Demand lifecycle reports: carrier acknowledgement times, time spent open and archive reasons."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    product,
    try_add,
    try_multiply,
    try_subtract,
    when,
    year,
)

from docketry.functions.numbers import to_decimal, to_double
from docketry.functions.text import null_to_empty, reason_key
from docketry.functions.times import (
    SECONDS_PER_DAY,
    from_epoch,
    timestamp_literal,
    month_label,
    month_number,
    month_of,
    add_seconds,
    seconds_between,
    to_epoch,
    whole_days,
)
from docketry.operators.joins import with_group_aggregates
from docketry.operators.latest import get_latest_per_key
from docketry.operators.ordered import build_histogram, quantile
from docketry.operators.series import fill_gaps, cumulative_sum
from docketry.plans.cases import parse_case_rows
from docketry.plans.marts import archived_mart, get_current_cases, read_uploaded
from docketry.plans.metadata import parse_metadata_rows
from docketry.schemas import (
    CASES,
    DEMAND_TABLES,
    DOCUMENT_ITEMS,
    METADATA,
    METADATA_ITEMS,
)
from docketry.sources.tables import read_tables
from docketry.storage import materialize

# Age buckets for open demands, each mapped to its exclusive lower bound in days.
AGE_BUCKETS = {"up_to_30_days": 0, "up_to_90_days": 30, "over_90_days": 90}

REPORT_TIME = "2026-01-01"
OBSERVED_UNTIL = "2025-01-01"


def compute_backlog(uploaded: DataFrame) -> DataFrame:
    """Count open demands per firm and age bucket at the end of every month that has any uploads.

    To avoid exploding a demand into one row per open month, emit a +1 delta in the month it enters a bucket
    and a -1 delta in the month it leaves. Cumulative sums of the deltas give the open counts.
    """
    archive_month = month_number("demand_archived_date")
    entry_months = [
        month_number(add_seconds("demand_uploaded_date", days * SECONDS_PER_DAY))
        for days in AGE_BUCKETS.values()
    ]
    cohort_keys = [
        null_to_empty("sending_firm"),
        array(*entry_months).alias("entered"),
        archive_month.alias("archived"),
    ]
    cohorts = materialize(uploaded.groupBy(*cohort_keys).count())
    report_months = cohorts.select(get("entered", 0).alias("month_no")).distinct()
    last_month = lit(report_months.agg(F.max("month_no")).first()[0]).cast("int")

    intervals = cohorts.select("*", posexplode("entered").alias("age_class", "since"))
    intervals = intervals.withColumn(
        "until", least(get("entered", col("age_class") + 1), "archived")
    )
    deltas = intervals.filter("until IS NULL OR since < until").selectExpr(
        "sending_firm",
        "age_class",
        "stack(2, since, count, until, -count) AS (month_no, change)",
    )
    monthly_deltas = (
        deltas.filter(col("month_no") <= last_month)
        .groupBy("sending_firm", "month_no")
        .agg(
            *(
                F.sum(
                    when(col("age_class") == index, col("change")).otherwise(0)
                ).alias(bucket)
                for index, bucket in enumerate(AGE_BUCKETS)
            )
        )
    )
    backlog = (
        fill_gaps(monthly_deltas, ["sending_firm"], "month_no", through=last_month)
        .withColumns(
            {
                bucket: cumulative_sum(bucket, ["sending_firm"], "month_no")
                for bucket in AGE_BUCKETS
            }
        )
        .withColumn("open_demands", sum(map(col, AGE_BUCKETS)))
    )
    return (
        backlog.filter("open_demands > 0")
        .join(report_months, "month_no", "left_semi")
        .select(
            month_label("month_no").alias("month"),
            "sending_firm",
            "open_demands",
            *AGE_BUCKETS,
        )
    )


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each firm's month-end backlog of open demands, bucketed by age at 30 and 90 days."""
    return compute_backlog(read_uploaded(spark, data_dir, "sending_firm"))


def compute_acknowledgement_times(cases: DataFrame, metadata: DataFrame) -> DataFrame:
    """Aggregate latency from first upload to first acknowledgement per carrier and year, including unbilled demands."""
    first_times = metadata.groupBy("document_id").agg(
        F.min("demand_uploaded_ts").alias("uploaded_ts"),
        F.min("receipt_ack_ts").alias("received_ts"),
    )
    demands = get_current_cases(cases, ["recipient_carrier"]).join(
        first_times.filter(isnotnull("uploaded_ts")), "document_id"
    )
    latencies = demands.select(
        null_to_empty("recipient_carrier"),
        year(from_epoch("uploaded_ts")).alias("upload_year"),
        try_subtract("received_ts", "uploaded_ts").alias("wait"),
    )
    group_keys = ["recipient_carrier", "upload_year"]
    latency = col("wait")
    return (
        build_histogram(
            latencies,
            group_keys,
            when(latency >= 0, latency),
            early=count_if(latency < 0),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("demand_count"),
            F.sum("known").alias("acknowledged"),
            F.sum("early").alias("out_of_order"),
            quantile(Fraction(1, 2)).alias("median_seconds"),
            quantile(Fraction(9, 10)).alias("p90_seconds"),
        )
    )


def carrier_ack_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's acknowledgement counts and exact median and 90th percentile latency."""
    return compute_acknowledgement_times(*read_tables(spark, data_dir, CASES, METADATA))


def compute_reason_distribution(archived: DataFrame) -> DataFrame:
    """Compute the row count, firm count and monthly share of each normalized reason in the archived mart."""
    reason_counts = archived.groupBy(
        month_of("demand_archived_date").alias("month"),
        reason_key("last_archive_reason").alias("archive_reason"),
    ).agg(
        count("*").alias("archived"), count_distinct("sending_firm").alias("firm_count")
    )
    with_totals = with_group_aggregates(
        reason_counts, ["month"], total=F.sum("archived")
    )
    return with_totals.withColumn("month_share", col("archived") / col("total")).drop(
        "total"
    )


def archive_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly archives by reason, with firm count and share. Reasons are normalized for case and whitespace."""
    columns = ("document_id", "demand_archived_date", "sending_firm")
    return compute_reason_distribution(
        archived_mart(*read_tables(spark, data_dir, *DEMAND_TABLES), columns)
    )


def find_overdue_demands(
    document_lines: DataFrame, metadata_lines: DataFrame, report_time: str
) -> DataFrame:
    """Find demands whose latest state is unarchived and whose current version was due before ``report_time``."""
    demand_keys = ["source_env", "document_id"]
    cases = parse_case_rows(document_lines).select(
        *demand_keys,
        "version",
        "line_id",
        "sending_firm",
        "recipient_carrier",
        "days_to_respond",
    )
    states = parse_metadata_rows(metadata_lines).select(
        *demand_keys,
        "written_at",
        "line_id",
        "demand_uploaded_ts",
        "receipt_ack_ts",
        "demand_archived_ts",
    )
    current = get_latest_per_key(cases, demand_keys, ["version", "line_id"]).join(
        get_latest_per_key(states, demand_keys, ["written_at", "line_id"]), demand_keys
    )
    days_to_respond = col("days_to_respond")
    report_ts = to_epoch(timestamp_literal(report_time))
    allowed_seconds = F.round(
        try_multiply(to_decimal(days_to_respond), lit(SECONDS_PER_DAY))
    ).try_cast("bigint")
    due_ts = when(
        to_double(days_to_respond) > 0, try_add("demand_uploaded_ts", allowed_seconds)
    )
    overdue = current.withColumn("due_ts", due_ts).filter(
        isnull("demand_archived_ts") & (col("due_ts") < report_ts)
    )
    return overdue.select(
        *demand_keys,
        "sending_firm",
        "recipient_carrier",
        "due_ts",
        whole_days(try_subtract(report_ts, "due_ts")).alias("days_overdue"),
        isnotnull("receipt_ack_ts").alias("acknowledged"),
    )


def overdue_demands(
    spark: SparkSession, data_dir: str, report_time: str = REPORT_TIME
) -> DataFrame:
    """List unarchived demands that need follow-up because the carrier's deadline passed before ``report_time``."""
    return find_overdue_demands(
        *read_tables(spark, data_dir, DOCUMENT_ITEMS, METADATA_ITEMS), report_time
    )


def estimate_survival(uploaded: DataFrame, observed_until: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate. Demands still open at ``observed_until`` are right-censored."""
    cutoff = timestamp_literal(observed_until)
    start = col("demand_uploaded_date")
    end = col("demand_archived_date")
    days_open = whole_days(seconds_between(start, least(end, cutoff)))
    durations = (
        uploaded.filter((start < cutoff) & (end.isNull() | (end >= start)))
        .groupBy(null_to_empty("claim_coverage"), days_open.alias("days_open"))
        .agg(count("*").alias("ending"), count_if(end < cutoff).alias("archived"))
    )
    survival_factor = 1 - col("archived") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", cumulative_sum("ending", ["claim_coverage"], desc("days_open"))
        )
        .filter("archived > 0")
        .withColumn(
            "still_open",
            product(survival_factor).over(
                Window.partitionBy("claim_coverage").orderBy("days_open")
            ),
        )
        .select("claim_coverage", "days_open", "at_risk", "archived", "still_open")
    )


def time_to_archive_curve(
    spark: SparkSession, data_dir: str, observed_until: str = OBSERVED_UNTIL
) -> DataFrame:
    """Report a survival curve per coverage: the share of demands still open by days since upload."""
    return estimate_survival(
        read_uploaded(spark, data_dir, "claim_coverage"), observed_until
    )
