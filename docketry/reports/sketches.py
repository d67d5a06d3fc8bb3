"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    xxhash64,
    year,
)

from docketry.functions.text import null_to_empty
from docketry.functions.times import month_of, seconds_between
from docketry.plans.audit import parse_actions
from docketry.plans.marts import read_uploaded
from docketry.schemas import AUDIT_ITEMS, Table
from docketry.sinks.warehouse import Warehouse
from docketry.sources.tables import read_table

CLIENT_SKETCHES = Table(
    "analytics.client_sketches",
    {
        "recipient_carrier": "string",
        "month": "string",
        "demand_count": "bigint",
        "clients": "binary",
    },
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A quantile's relative rank error within its group is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A frequent-items sketch of this size has a count error below 0.025% of all lines, so values with a
# frequency of at least 0.2% always pass the reporting threshold, and values below 0.1% never do.
MAX_TRACKED_VALUES = 10_000
MIN_REPORTED_SHARE = 0.0015
MERGE_GROUPS = 256


def compute_client_sketches(uploaded_demands: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client ids per carrier and month."""
    # Hash the ids first because the sketch ignores empty strings.
    client_sketch = hll_sketch_agg(xxhash64("matter_client_id"), REGISTER_BITS)
    return (
        uploaded_demands.filter(isnotnull("matter_client_id"))
        .groupBy(
            null_to_empty("recipient_carrier"),
            month_of("demand_uploaded_date").alias("month"),
        )
        .agg(count("*").alias("demand_count"), client_sketch.alias("clients"))
    )


def estimate_clients_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches into monthly, yearly and all-time distinct client estimates."""
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("recipient_carrier", "period")
        .agg(
            F.sum("demand_count").alias("demand_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct clients per carrier from stored sketches."""
    uploaded_demands = read_uploaded(
        spark, data_dir, "recipient_carrier", "matter_client_id"
    )
    release = Warehouse.scratch(spark).release()
    release.replace(CLIENT_SKETCHES, compute_client_sketches(uploaded_demands))
    return estimate_clients_per_period(
        release.publish("client_sketches").read(CLIENT_SKETCHES)
    )


def estimate_archive_quantiles(uploaded_demands: DataFrame) -> DataFrame:
    """Estimate time-to-archive quantiles from one sketch per group, excluding demands archived before upload."""
    duration = seconds_between("demand_uploaded_date", "demand_archived_date")
    estimates = percentile_approx(duration, list(QUANTILES.values()), RANK_ACCURACY)
    return (
        uploaded_demands.filter("demand_archived_date >= demand_uploaded_date")
        .groupBy(
            null_to_empty("claim_coverage"),
            year("demand_archived_date").alias("archive_year"),
        )
        .agg(
            count("*").alias("demand_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_archive_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 time from upload to archive, per coverage and year."""
    return estimate_archive_quantiles(read_uploaded(spark, data_dir, "claim_coverage"))


def find_heavy_hitters(audit_lines: DataFrame) -> DataFrame:
    """Find frequent ids in one pass, shuffling only sketches. Merge in two stages so no task receives them all."""
    id_values = parse_actions(audit_lines).selectExpr(
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        "stack(2, 'documentId', document_id, 'actorId', actor_id) AS (attribute, value)",
    )
    partial_sketches = (
        id_values.filter(isnotnull("value"))
        .groupBy("attribute", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) AS sketch"),
            count("*").alias("lines"),
        )
    )
    merged_sketches = partial_sketches.groupBy("attribute").agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_values = merged_sketches.selectExpr(
        "attribute",
        f"inline(approx_top_k_estimate(sketch, {round(2 / MIN_REPORTED_SHARE)})) AS (id_value, approx_lines)",
        "total_lines",
    )
    return top_values.filter(
        col("approx_lines") >= col("total_lines") * MIN_REPORTED_SHARE
    )


def audit_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents and users on about 0.15% or more of audit lines, which may indicate a runaway integration."""
    return find_heavy_hitters(read_table(spark, data_dir, AUDIT_ITEMS))
