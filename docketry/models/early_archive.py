"""Predict which demands will be archived soon after upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.functions.text import name_key
from docketry.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from docketry.models.linear import with_probability
from docketry.plans.marts import read_uploaded
from docketry.storage import materialize

EARLY_ARCHIVE_DAYS = 90

# To avoid label leakage, training ends just over EARLY_ARCHIVE_DAYS before scoring starts.
TRAIN_CUTOFF = "2023-10-01"
SCORING_START = "2024-01-01"

_TEXT_PREDICTORS = ("sending_firm", "recipient_carrier", "loss_state")
PREDICTORS = (
    *_TEXT_PREDICTORS,
    "customer_id",
    "claim_coverage",
    "document_type",
    "demand_template_id",
    "demand_is_deliverable",
)


def score_early_archives(
    uploads_df: DataFrame, learn_before: str, score_from: str
) -> DataFrame:
    """Score demands by logistic regression on features known at upload. ``uploads_df`` must contain ``PREDICTORS``."""
    uploaded_at = col("demand_uploaded_date")
    is_early = (
        seconds_between(uploaded_at, "demand_archived_date")
        <= EARLY_ARCHIVE_DAYS * SECONDS_PER_DAY
    )
    demands_df = uploads_df.withColumns(
        {
            "label": is_early.eqNullSafe(True),
            **{column: name_key(column) for column in _TEXT_PREDICTORS},
        }
    )
    demands_df = materialize(demands_df)
    train_df = demands_df.filter(uploaded_at < timestamp_literal(learn_before))
    scoring_df = demands_df.filter(uploaded_at >= timestamp_literal(score_from))
    scored_df = with_probability(
        train_df, scoring_df, PREDICTORS, "score", shrinkage=8.0
    )
    return scored_df.select(
        "document_id", col("label").alias("archived_early"), "score"
    )


def early_archive_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: str = TRAIN_CUTOFF,
    score_from: str = SCORING_START,
) -> DataFrame:
    """Return each recent demand's probability of being archived within 90 days, along with the actual outcome."""
    return score_early_archives(
        read_uploaded(spark, data_dir, *PREDICTORS), learn_before, score_from
    )
