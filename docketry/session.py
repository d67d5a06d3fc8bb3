"""Spark session setup for jobs run from the command line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only improve performance; they do not affect results.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The application is single-user and its batches rerun the same plans, so compile each plan only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set by the cluster or the user, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_or_create_session(
    app_name: str = "docketry", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one, applying ``overrides`` on top of the default config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    set_defaults(spark, TUNING_CONFIG)
    return spark
