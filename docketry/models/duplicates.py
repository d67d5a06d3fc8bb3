"""Detect duplicate verification requests with a model trained on flags set manually by staff.

To avoid pairwise comparison, each request gets several fingerprints, built from different fields so that a typo
affects only some. The features encode which fingerprints match an earlier request and how recently they first appeared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from docketry.functions.text import claim_key, composite_key, name_key, words
from docketry.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from docketry.models.linear import with_probability
from docketry.operators.joins import join_lookup
from docketry.plans.requests import CREATED
from docketry.schemas import REQUESTS
from docketry.sources.tables import read_table
from docketry.storage import materialize

SCORE_FROM = "2024-01-01"
RECENT_DAYS = 30


def _fingerprints() -> dict[str, Column]:
    """Build the fingerprints that duplicate requests are likely to share. Each is null if a component is missing."""

    def normalize_names(column: str) -> Column:
        return array_join(sort_array(words(column)), " ")

    claim = claim_key("reporting_claim_number")
    clients = normalize_names("client_names")
    loss_date = col("date_of_loss").cast("string")
    request_type = col("request_type")
    return {
        "claim": claim,
        "claim_and_clients": composite_key(claim, clients),
        "policy": claim_key("reporting_policy_number"),
        "loss_and_clients": composite_key(loss_date, clients),
        "loss_and_insured": composite_key(
            loss_date, normalize_names("reporting_insured")
        ),
        "loss_and_parties": composite_key(
            loss_date,
            request_type,
            name_key("firm_name"),
            name_key("reporting_carrier"),
        ),
    }


def compute_fingerprint_recency(requests_df: DataFrame) -> DataFrame:
    """Label each dated request's fingerprints as first seen 'recently' or 'long ago', or null if not seen earlier."""
    fingerprints = _fingerprints()
    request_cols = ["request_id", CREATED, "duplicate_request"]
    exploded_df = requests_df.filter(isnotnull(CREATED)).select(
        *request_cols, posexplode(array(*fingerprints.values())).alias("kind", "text")
    )
    # Salt null fingerprints with the request ID so they never match another request.
    null_salt = when(isnull("text"), col("request_id"))
    hashed_df = materialize(
        exploded_df.select(
            *request_cols, "kind", xxhash64("kind", "text", null_salt).alias("print")
        )
    )
    first_seen_df = hashed_df.groupBy("print").agg(
        F.min(CREATED).alias("first_seen"), F.max(CREATED).alias("last_seen")
    )
    is_recent = seconds_between("first_seen", CREATED) <= RECENT_DAYS * SECONDS_PER_DAY
    recency = when(
        col("first_seen") < col(CREATED),
        when(is_recent, "recently").otherwise("long ago"),
    )
    return (
        join_lookup(
            hashed_df, first_seen_df.filter("first_seen < last_seen"), ["print"]
        )
        .groupBy(*request_cols)
        .agg(
            *(
                F.max(when(col("kind") == index, recency)).alias(name)
                for index, name in enumerate(fingerprints)
            )
        )
    )


def score_duplicates(requests_df: DataFrame, score_from: str) -> DataFrame:
    """Train a logistic regression on the fingerprint recency of requests before ``score_from`` and score the rest."""
    features_df = materialize(compute_fingerprint_recency(requests_df))
    predictors = [
        column for column in features_df.columns if column not in REQUESTS.types
    ]
    is_before_cutoff = col(CREATED) < timestamp_literal(score_from)
    train_df = features_df.filter(
        is_before_cutoff & isnotnull("duplicate_request")
    ).withColumnRenamed("duplicate_request", "label")
    scored_df = with_probability(
        train_df,
        features_df.filter(~is_before_cutoff),
        predictors,
        "score",
        shrinkage=0.5,
    )
    return scored_df.select("request_id", "duplicate_request", "score")


def duplicate_request_model(
    spark: SparkSession, data_dir: str, score_from: str = SCORE_FROM
) -> DataFrame:
    """Predict the probability that each recent request is a duplicate, to avoid billing unflagged duplicates."""
    return score_duplicates(read_table(spark, data_dir, REQUESTS), score_from)
