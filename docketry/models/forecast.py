"""Forecast monthly billable uploads per firm.

A firm's own history is short and noisy, so it is used only to estimate a level: an exponentially weighted mean
of its monthly counts. Seasonality and growth relative to that level are estimated by pooling all firms
at the same forecast origin in previous years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from docketry.functions.times import month_label
from docketry.plans.marts import read_uploaded
from docketry.reports.firms import count_monthly_uploads
from docketry.storage import materialize

FIRST_MONTH = "2024-10"
HORIZON = 3

# Weight of the latest month in a firm's level, and the number of previous years used to estimate seasonality.
SMOOTHING = 0.4
SEASON_YEARS = 3

# Pseudocount that shrinks seasonal factors toward 1, stabilizing them when the history is short.
PRIOR_UPLOADS = 50


def forecast_uploads(
    uploads_df: DataFrame, first_month: str, horizon: int = HORIZON
) -> DataFrame:
    """Return forecast and actual counts over ``horizon`` months for each firm with uploads before ``first_month``."""
    year, month = map(int, first_month.split("-"))
    forecast_origin = year * 12 + month - 1
    origins = explode(
        sequence(
            lit(forecast_origin - 12 * SEASON_YEARS), lit(forecast_origin), lit(12)
        )
    )
    month_offset = col("month_no") - col("origin")
    upload_count = col("uploaded")
    weighted_sum = F.sum(
        when(
            month_offset < 0,
            upload_count * SMOOTHING * F.pow(1 - SMOOTHING, -month_offset - 1),
        )
    )
    weight_since_first_upload = 1 - F.pow(1 - SMOOTHING, -F.min(month_offset))
    levels_df = materialize(
        count_monthly_uploads(uploads_df)
        .withColumn("origin", origins)
        .groupBy("sending_firm", "origin")
        .agg(
            try_divide(weighted_sum, weight_since_first_upload).alias("level"),
            array(
                *(
                    F.sum(when(month_offset == step, upload_count).otherwise(0))
                    for step in range(horizon)
                )
            ).alias("actual"),
        )
        .filter(isnotnull("level"))
    )

    history_df = levels_df.filter(col("origin") < forecast_origin)
    total_level, *actual_totals = history_df.agg(
        F.sum("level"), *(F.sum(col("actual")[step]) for step in range(horizon))
    ).first()
    seasonal_factors = lit(
        [
            ((total or 0) + PRIOR_UPLOADS) / ((total_level or 0) + PRIOR_UPLOADS)
            for total in actual_totals
        ]
    )

    horizon_df = levels_df.filter(col("origin") == forecast_origin).select(
        "*", posexplode("actual").alias("step", "uploaded")
    )
    return horizon_df.select(
        "sending_firm",
        month_label(col("origin") + col("step")).alias("month"),
        "uploaded",
        (col("level") * seasonal_factors[col("step")]).alias("forecast"),
    )


def firm_volume_forecast(
    spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH
) -> DataFrame:
    """Forecast uploads per firm for three months from ``first_month``, including actual counts for evaluation."""
    return forecast_uploads(read_uploaded(spark, data_dir, "sending_firm"), first_month)
