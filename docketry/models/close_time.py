"""Predict the time to close a verification request from features available at intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, lit, log, weekday, when

from docketry.functions.numbers import nan_to_null
from docketry.functions.text import name_key
from docketry.functions.times import hours_between, timestamp_literal
from docketry.models.linear import with_estimate
from docketry.plans.requests import CLOSED, CREATED, filter_reportable
from docketry.schemas import REQUESTS
from docketry.sources.tables import read_table

SCORE_FROM = "2024-01-01"

# Requests with this many claimants or more form one category.
MANY_CLAIMANTS = 5

_CATEGORICAL_COLUMNS = (
    "request_type",
    "reporting_carrier",
    "accident_state",
    "coverage",
    "documentation_status",
)


def predict_close_times(requests: DataFrame, score_from: str) -> DataFrame:
    """Predict hours to close with ridge regression. The target is log hours because delays are multiplicative."""
    hours = hours_between(CREATED, CLOSED)
    claimants = nan_to_null("number_of_claimants")
    predictors = {
        **{column: name_key(column) for column in _CATEGORICAL_COLUMNS},
        "claimants": when(
            claimants >= 0, F.round(least(claimants, lit(MANY_CLAIMANTS)))
        ).cast("string"),
        "weekday": weekday(CREATED).cast("string"),
    }
    features_df = filter_reportable(requests).withColumns(
        {**predictors, "actual_hours": when(hours > 0, hours)}
    )
    split_time = timestamp_literal(score_from)
    train_df = features_df.filter((col(CLOSED) < split_time) & (hours > 0)).withColumn(
        "label", log("actual_hours")
    )
    scoring_df = features_df.filter(col(CREATED) >= split_time)
    predictions = with_estimate(
        train_df, scoring_df, list(predictors), "log_hours", shrinkage=3.0
    )
    return predictions.select(
        "request_id", "actual_hours", exp("log_hours").alias("predicted_hours")
    )


def request_close_time_model(
    spark: SparkSession, data_dir: str, score_from: str = SCORE_FROM
) -> DataFrame:
    """Return predicted and actual hours to close for requests created on or after ``score_from``."""
    return predict_close_times(read_table(spark, data_dir, REQUESTS), score_from)
