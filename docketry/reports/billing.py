"""Billing reports: usage statements, rollups, double-billing risks and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    grouping,
    isnotnull,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from docketry.frames import union_all
from docketry.functions.text import claim_key, name_key, null_to_empty
from docketry.functions.times import (
    SECONDS_PER_DAY,
    month_of,
    add_seconds,
    seconds_between,
    whole_days,
)
from docketry.operators.ordered import (
    PreviousValue,
    RunningSum,
    GroupTotal,
    scan_in_order,
)
from docketry.plans.marts import demands_summary, read_uploaded
from docketry.plans.requests import is_waived, filter_reportable
from docketry.schemas import REQUESTS
from docketry.sources.tables import read_table


def compute_monthly_usage(uploaded: DataFrame, requests: DataFrame) -> DataFrame:
    """Count demands and closed requests per month and firm. Firm name is the only key the two systems share."""
    demands = uploaded.select(
        month_of("demand_uploaded_date").alias("month"),
        col("sending_firm").alias("firm_name"),
        lit(True).alias("is_demand"),
    )
    closed_requests = requests.filter(isnotnull("customer_close_datetime")).select(
        month_of("customer_close_datetime").alias("month"),
        "firm_name",
        is_waived().alias("waived"),
    )
    return (
        union_all([demands, closed_requests])
        .groupBy("month", name_key(null_to_empty("firm_name")).alias("firm_key"))
        .agg(
            count_if("is_demand").alias("demand_count"),
            count_if(~col("waived")).alias("billable_requests"),
            count_if("waived").alias("waived_requests"),
        )
    )


def monthly_firm_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly usage per firm: demands, and closed requests split into billable and waived."""
    return compute_monthly_usage(
        read_uploaded(spark, data_dir, "sending_firm"),
        read_table(spark, data_dir, REQUESTS),
    )


def roll_up_summary(summary: DataFrame) -> DataFrame:
    """Aggregate the summary over six grouping sets in one pass. ``grain`` identifies the grouping set."""
    year = substring("month", 1, 4)
    quarter = concat_ws("-Q", year, ceil(substring("month", 6, 2).try_cast("int") / 3))
    periods = summary.select(
        null_to_empty("sending_firm").alias("firm"),
        quarter.alias("quarter"),
        year.alias("year"),
        "uploaded",
        "archived",
    )
    dimensions = ["firm", "quarter", "year"]
    grouping_sets = [
        ["firm", "quarter"],
        ["firm", "year"],
        ["firm"],
        ["quarter"],
        ["year"],
        [],
    ]
    grain = concat_ws(
        "_", *(when(grouping(dimension) == 0, dimension) for dimension in dimensions)
    )
    totals = periods.groupingSets(grouping_sets, *dimensions).agg(
        grain.alias("grain"),
        F.sum("uploaded").alias("uploaded"),
        F.sum("archived").alias("archived"),
    )
    return totals.select(
        when(col("grain") == "", "total").otherwise(col("grain")).alias("grain"),
        coalesce("quarter", "year", lit("")).alias("period"),
        null_to_empty("firm").alias("sending_firm"),
        "uploaded",
        "archived",
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upload and archive totals for dashboards: by quarter, by year and overall, per firm and for all firms."""
    return roll_up_summary(demands_summary(spark, data_dir))


def find_resubmissions(uploaded: DataFrame, within_days: int = 30) -> DataFrame:
    """Find demands uploaded at most ``within_days`` after the previous one with the same firm, client and claim."""
    group_keys = ["claim_key", "sending_firm", "client_name"]
    order_by = ["demand_uploaded_date", "document_id"]
    demands = uploaded.withColumn("claim_key", claim_key("claim_number")).dropna(
        subset=group_keys
    )
    demands = demands.select(*group_keys, *order_by, struct(*order_by).alias("upload"))
    return (
        scan_in_order(demands, group_keys, order_by, earlier=PreviousValue("upload"))
        .select(
            "document_id",
            col("earlier.document_id").alias("previous_document_id"),
            "sending_firm",
            "claim_key",
            seconds_between(
                "earlier.demand_uploaded_date", "demand_uploaded_date"
            ).alias("gap_seconds"),
        )
        .filter(col("gap_seconds") <= within_days * SECONDS_PER_DAY)
    )


def resubmitted_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possible double charges: demands at most 30 days after one with the same firm, client and claim."""
    return find_resubmissions(
        read_uploaded(spark, data_dir, "sending_firm", "client_name", "claim_number")
    )


def match_subsequent_demands(
    requests: DataFrame, uploaded: DataFrame, within_days: int = 365
) -> DataFrame:
    """Match each reportable request to demands for the same claim uploaded in the next ``within_days`` days.

    This is a sweep-line range join that avoids materializing request-demand pairs. Each claim's uploads and request
    window boundaries are scanned in descending time order. The difference in the running upload count between the
    two boundaries is the request's demand count, and the last upload scanned is its earliest match.
    """
    start_event, upload_event, end_event = 0, 1, 2
    created = col("request_created_datetime")
    bounds = create_map(
        lit(start_event),
        created,
        lit(end_event),
        add_seconds(created, within_days * SECONDS_PER_DAY),
    )
    boundary_events = filter_reportable(requests).select(
        "request_id",
        when(created.isNotNull(), claim_key("reporting_claim_number")).alias("claim"),
        explode(bounds).alias("kind", "at"),
    )
    uploads = uploaded.select(
        claim_key("claim_number").alias("claim"),
        lit(upload_event).alias("kind"),
        col("demand_uploaded_date").alias("at"),
        "document_id",
        struct("demand_uploaded_date", "document_id").alias("demand"),
    ).filter(isnotnull("claim"))
    scanned = scan_in_order(
        union_all([boundary_events, uploads]).withColumn(
            "uploads", isnotnull("demand").cast("int")
        ),
        ["claim"],
        ["at", "kind", "document_id", "request_id"],
        descending=True,
        passed=RunningSum("uploads"),
        next_demand=PreviousValue("demand"),
    )
    is_start = col("kind") == start_event
    days_to_demand = whole_days(
        seconds_between("at", "next_demand.demand_uploaded_date")
    )
    matches = (
        scanned.filter(col("kind") != upload_event)
        .groupBy("request_id")
        .agg(
            F.sum(when(is_start, col("passed")).otherwise(-col("passed"))).alias(
                "demand_count"
            ),
            F.max(when(is_start, col("next_demand.document_id"))).alias(
                "first_document_id"
            ),
            F.max(when(is_start, days_to_demand)).alias("days_to_demand"),
        )
    )
    return matches.withColumns(
        {
            column: when(col("demand_count") > 0, col(column))
            for column in ("first_document_id", "days_to_demand")
        }
    )


def request_to_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which verification requests converted to billable demands within a year, and the days to conversion."""
    return match_subsequent_demands(
        read_table(spark, data_dir, REQUESTS),
        read_uploaded(spark, data_dir, "claim_number"),
    )


def sample_invoice_demands(
    uploaded: DataFrame, sampling_divisor: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``sampling_divisor``) of each invoice's n demands, taking the smallest seeded hashes."""
    invoice_keys = ["month", "sending_firm"]
    hashed = uploaded.select(
        "document_id",
        month_of("demand_uploaded_date").alias("month"),
        null_to_empty("sending_firm"),
        xxhash64(lit(seed), "document_id").alias("lot"),
        lit(1).alias("one"),
    )
    ranked = scan_in_order(
        hashed,
        invoice_keys,
        ["lot", "document_id"],
        turn=RunningSum("one"),
        group_size=GroupTotal("one"),
    )
    return (
        ranked.withColumn("sample_size", ceil(col("group_size") / sampling_divisor))
        .filter("turn <= sample_size")
        .select("document_id", *invoice_keys, "group_size", "sample_size")
    )


def invoice_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample one in fifty demands per invoice (at least one) for staff review. Deterministic for a given seed."""
    return sample_invoice_demands(
        read_uploaded(spark, data_dir, "sending_firm"), seed=seed
    )
