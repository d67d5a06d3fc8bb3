"""Read and write item exports as directories of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
)

from docketry.frames import run_concurrently, union_all
from docketry.functions import json_values as J
from docketry.schemas import DOCUMENT_ITEMS, EXPORTS, Table
from docketry.sources.tables import read_table
from docketry.storage import scratch_path

TRIAL_ROW_LIMIT = 500


def write_json_lines(lines_df: DataFrame, path: str) -> None:
    """Write each ``item`` as one line.

    Embedded line feeds are replaced with carriage returns. JSON treats both the same way: as whitespace
    between tokens and as an error inside a string.
    """
    lines_df.select(replace("item", lit("\n"), lit("\r"))).write.text(
        path, lineSep="\n"
    )


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, even if the cluster is configured to ignore them."""
    return spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, recursiveFileLookup=True
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` into the ``item`` column, including empty lines."""
    return (
        strict_reader(spark).text(path, lineSep="\n").withColumnRenamed("value", "item")
    )


def count_attribute_types(lines_df: DataFrame) -> DataFrame:
    """Count items by top-level attribute and JSON type, with a separate count for unparseable items."""
    items_df = J.with_parsed_json(lines_df, "item", "map<string, variant>").select(
        isnull("parsed").alias("unreadable"), "parsed"
    )
    attributes_df = items_df.select(
        "unreadable", explode_outer("parsed").alias("attribute", "value")
    )
    value_type = when(col("unreadable"), "unreadable").otherwise(
        J.json_type_of(col("value"))
    )
    return (
        attributes_df.filter(col("unreadable") | isnotnull("attribute"))
        .groupBy(
            coalesce("attribute", lit("")).alias("attribute"),
            value_type.alias("value_kind"),
        )
        .agg(count("*").alias("item_count"))
    )


def scan_item_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each export as JSON Lines files and profile its attribute types to detect schema drift."""

    def profile_export(export: Table) -> DataFrame:
        path = scratch_path(spark, export.name)
        write_json_lines(read_table(spark, data_dir, export), path)
        return count_attribute_types(read_json_lines(spark, path)).select(
            lit(export.name).alias("export_name"), "*"
        )

    return union_all(run_concurrently(spark, profile_export, EXPORTS))


def capped_scan(
    spark: SparkSession, data_dir: str, row_limit: int = TRIAL_ROW_LIMIT
) -> DataFrame:
    """Return up to ``row_limit`` arbitrary document lines for a trial load. Each task stops reading at the limit."""
    return read_table(spark, data_dir, DOCUMENT_ITEMS).limit(row_limit)
