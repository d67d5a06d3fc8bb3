"""Reports on template version drift and its effect on demands created with an earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from docketry.functions.times import from_epoch, month_of
from docketry.operators.joins import join_lookup
from docketry.operators.quality import any_null
from docketry.plans.deliveries import incoming_metadata
from docketry.plans.marts import get_current_templates, is_client_level
from docketry.plans.metadata import parse_metadata_rows
from docketry.plans.templates import template_rows
from docketry.schemas import METADATA_ITEMS, TEMPLATE_ITEMS, TEMPLATES
from docketry.sources.tables import PROD_ENV, filter_by_environment, read_tables
from docketry.storage import materialize

_PIN_COLUMNS = (
    "document_id",
    "demand_template_id",
    "pinned_version",
    "demand_uploaded_ts",
)


def detect_template_drift(demands: DataFrame, templates: DataFrame) -> DataFrame:
    """Find demands whose ``pinned_version`` is below the current template version and classify the billing effect."""
    by_version = templates.groupBy(
        "template_id", col("version").alias("pinned_version")
    )
    pinned = by_version.agg(F.min("template_name").alias("pinned_name"))
    current = get_current_templates(templates).selectExpr(
        "template_id", "version AS current_version", "client_level"
    )
    with_current = join_lookup(
        demands.withColumnRenamed("demand_template_id", "template_id"),
        current,
        ["template_id"],
    )
    outdated = join_lookup(
        with_current.filter("pinned_version < current_version"),
        pinned,
        ["template_id", "pinned_version"],
    )
    billing_effect = (
        when(isnull("pinned_name"), "unknown_pin")
        .when(col("client_level") == is_client_level("pinned_name"), "none")
        .when(col("client_level"), "now_excluded")
        .otherwise("now_billable")
    )
    upload_month = month_of(from_epoch("demand_uploaded_ts")).alias("upload_month")
    base_columns = ["document_id", "template_id", "pinned_version", "current_version"]
    return outdated.select(
        *base_columns, upload_month, billing_effect.alias("billing_effect")
    )


def pinned_template_drift(
    spark: SparkSession, data_dir: str, env: str = PROD_ENV
) -> DataFrame:
    """Report demands pinned to an older template version than the one used for billing, and the billing effect."""
    metadata_items, template_items, stored = read_tables(
        spark, data_dir, METADATA_ITEMS, TEMPLATE_ITEMS, TEMPLATES
    )
    valid_exported = template_rows(filter_by_environment(template_items, env)).filter(
        ~any_null(TEMPLATES.required)
    )
    templates = materialize(
        stored.select(*TEMPLATES.required).union(
            valid_exported.select(*TEMPLATES.required)
        )
    )
    return detect_template_drift(
        incoming_metadata(
            parse_metadata_rows(filter_by_environment(metadata_items, env)),
            _PIN_COLUMNS,
        ),
        templates,
    )
