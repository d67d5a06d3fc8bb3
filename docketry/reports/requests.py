"""Reports on verification requests: turnaround time, queue length, policy limits and staff workload."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from docketry.functions import json_values as J
from docketry.functions.numbers import nan_to_null
from docketry.functions.text import ascii_upper, null_to_empty, trim
from docketry.functions.times import business_days_between, day_of, month_of
from docketry.operators.ordered import build_histogram, quantile
from docketry.operators.series import fill_gaps, cumulative_sum
from docketry.plans.requests import CLOSED, CREATED, filter_reportable
from docketry.schemas import POLICY_LIMITS, REQUESTS
from docketry.sources.tables import read_table


def compute_turnaround(requests: DataFrame) -> DataFrame:
    """Aggregate turnaround by creation month and type. Requests closed before creation do not count as closed."""
    dated_requests = filter_reportable(requests).filter(isnotnull(CREATED))
    dated_requests = dated_requests.select(
        month_of(CREATED).alias("month"), null_to_empty("request_type"), CREATED, CLOSED
    )
    business_days = when(
        col(CLOSED) >= col(CREATED), business_days_between(CREATED, CLOSED)
    )
    return (
        build_histogram(dated_requests, ["month", "request_type"], business_days)
        .groupBy("month", "request_type")
        .agg(
            F.sum("frequency").alias("request_count"),
            F.sum("known").alias("closed_count"),
            try_divide(F.sum(col("value") * col("known")), F.sum("known")).alias(
                "mean_business_days"
            ),
            quantile(Fraction(9, 10)).alias("p90_business_days"),
        )
    )


def request_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closed request counts with mean and p90 turnaround in business days, per month and request type."""
    return compute_turnaround(read_table(spark, data_dir, REQUESTS))


def compute_queue_lengths(requests: DataFrame) -> DataFrame:
    """Compute the daily running total of opened minus closed requests, excluding those closed before creation."""
    valid_requests = filter_reportable(requests).filter(
        coalesce(CLOSED, CREATED) >= col(CREATED)
    )
    events = valid_requests.select(
        null_to_empty("request_type"),
        posexplode(array(day_of(CREATED), day_of(CLOSED))).alias(
            "is_close", "calendar_day"
        ),
    )
    daily_counts = (
        events.filter(isnotnull("calendar_day"))
        .groupBy("request_type", "calendar_day")
        .agg(
            F.sum(1 - col("is_close")).alias("opened_count"),
            F.sum("is_close").alias("closed_count"),
        )
    )
    net_change = col("opened_count") - col("closed_count")
    daily_series = fill_gaps(daily_counts, ["request_type"], "calendar_day")
    return daily_series.withColumn(
        "open_at_end", cumulative_sum(net_change, ["request_type"], "calendar_day")
    )


def open_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily counts of opened, closed and still-open requests per type, for capacity planning."""
    return compute_queue_lengths(read_table(spark, data_dir, REQUESTS))


def profile_policy_limits(requests: DataFrame) -> DataFrame:
    """Summarize policy limits. Only finite, positive limits count as known; mode ties resolve to the smallest value."""
    normalized = filter_reportable(requests).withColumn(
        "accident_state", ascii_upper(trim(null_to_empty("accident_state")))
    )
    limits = normalized.unpivot(
        "accident_state", list(POLICY_LIMITS), "limit_name", "amount"
    )
    amount = col("amount")
    group_keys = ["accident_state", "limit_name"]
    return (
        build_histogram(
            limits, group_keys, when((amount > 0) & (amount < float("inf")), amount)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("request_count"),
            F.sum("known").alias("known_count"),
            F.min("value").alias("lowest"),
            quantile(Fraction(1, 2)).alias("median_limit"),
            min_by("value", struct(-col("known"), "value")).alias("most_common"),
            F.max("value").alias("highest"),
        )
    )


def policy_limit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range, exact median and mode of each policy limit type per state."""
    return profile_policy_limits(read_table(spark, data_dir, REQUESTS))


def compute_assignee_effort(requests: DataFrame) -> DataFrame:
    """Aggregate monthly workload per assignee. Names can change, so all months use the latest request's name."""
    started_requests = requests.filter(isnotnull("claim_set_up_start_date"))
    parsed_requests = J.with_parsed_json(
        started_requests, "claim_set_up_assignee", J.shape("id", name="string")
    )
    monthly_totals = (
        parsed_requests.withColumn("assignee_id", J.as_string(col("parsed.id")))
        .filter(isnotnull("assignee_id"))
        .groupBy(month_of("claim_set_up_start_date").alias("month"), "assignee_id")
        .agg(
            F.max(struct("request_id", "parsed.name")).alias("latest"),
            count("*").alias("request_count"),
            count("claim_set_up_close_date").alias("completed"),
            F.sum(nan_to_null("number_of_attempted_calls")).alias("calls"),
            F.sum(nan_to_null("number_of_attempted_emails")).alias("emails"),
        )
    )
    latest_name = F.max("latest").over(Window.partitionBy("assignee_id"))["name"]
    return monthly_totals.select(
        "month",
        "assignee_id",
        latest_name.alias("assignee_name"),
        "request_count",
        "completed",
        *(coalesce(column, lit(0.0)).alias(column) for column in ("calls", "emails")),
    )


def assignee_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly workload per claim setup assignee: requests started and completed, calls and emails."""
    return compute_assignee_effort(read_table(spark, data_dir, REQUESTS))
