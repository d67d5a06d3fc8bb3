"""Segment firms by the coverage mix of their demands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, isnotnull

from docketry.models.clusters import assign_clusters
from docketry.plans.marts import read_uploaded
from docketry.storage import materialize

COVERAGES = ("BI", "UM", "UIM", "PD", "PIP", "MedPay")
MIN_DEMANDS = 5
NUM_RESTARTS = 4


def cluster_firms_by_coverage(
    uploads_df: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Run k-means on the coverage shares of firms with at least ``MIN_DEMANDS`` demands."""
    coverage_shares = [
        count_if(col("claim_coverage") == coverage) / count("*")
        for coverage in COVERAGES
    ]
    profiles_df = materialize(
        uploads_df.filter(isnotnull("sending_firm"))
        .groupBy("sending_firm")
        .agg(count("*").alias("demand_count"), array(*coverage_shares).alias("shares"))
        .filter(col("demand_count") >= MIN_DEMANDS)
        .sortWithinPartitions("sending_firm")
    ).withColumn("features", array_to_vector(col("shares")))
    segmented_df, _ = assign_clusters(
        profiles_df,
        KMeans(k=num_segments, seed=0, predictionCol="segment_no"),
        NUM_RESTARTS,
    )
    return segmented_df.select("sending_firm", "demand_count", "segment_no")


def firm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firms into up to four customer segments with similar coverage mixes."""
    return cluster_firms_by_coverage(
        read_uploaded(spark, data_dir, "sending_firm", "claim_coverage")
    )
