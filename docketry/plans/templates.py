"""Parse template items, one per template version, into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from docketry.functions import json_values as J
from docketry.functions.numbers import rounded
from docketry.operators.quality import matching_condition_names
from docketry.plans.outcomes import built, with_outcome
from docketry.schemas import TEMPLATE_ITEMS, TEMPLATES
from docketry.sources.tables import read_table

# A template is incomplete if any of these keys is missing.
REQUIRED_KEYS = ("templateId", "templateName", "version")

_TEMPLATE = J.shape(
    templateId="string",
    templateName="string",
    version="string",
    defaultDemandConfig="string",
)


def flatten_templates(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, the template columns and ``missing_fields`` to every line. No lines are rejected."""
    flattened = J.with_parsed_json(lines, "item", _TEMPLATE).withColumns(
        {
            "template_id": col("parsed.templateId"),
            "template_name": col("parsed.templateName"),
            "version": rounded(col("parsed.version"), "int"),
            "default_demand_config": col("parsed.defaultDemandConfig"),
            "missing_fields": matching_condition_names(
                {key: isnull(f"parsed.{key}") for key in REQUIRED_KEYS}
            ),
        }
    )
    return with_outcome(flattened)


def template_rows(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that produce a template row."""
    return built(flatten_templates(lines))


def build_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed row per template item, with its config as JSON text and a list of missing fields."""
    rows = template_rows(read_table(spark, data_dir, TEMPLATE_ITEMS))
    return rows.select("line_id", *TEMPLATES.columns, "missing_fields")
