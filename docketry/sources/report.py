"""Read the verification report: saved response pages with rows keyed by field id, and the field catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from docketry.frames import collect_bounded, repartition_if_needed
from docketry.functions import json_values as J
from docketry.functions.text import (
    ascii_lower,
    camel_case,
    snake_case,
    string_array_literal,
)
from docketry.operators.joins import join_lookup
from docketry.operators.quality import DataQualityError, any_null
from docketry.schemas import REPORT_FIELDS, REPORT_PAGES, REQUESTS
from docketry.sources.tables import filter_by_environment, read_table, read_tables

MAX_FIELDS = 10_000

_PAGE_SCHEMA = J.shape(data=f"array<map<string, {J.shape('value')}>>")


def map_fields_to_columns(fields_df: DataFrame) -> DataFrame:
    """Add each label's ``camel_name`` and its matching request column, if any, as ``target_column``."""
    column_name = snake_case("camel_name")
    return fields_df.withColumn("camel_name", camel_case("field_label")).withColumn(
        "target_column", when(column_name.isin(REQUESTS.columns), column_name)
    )


def load_catalog(fields_df: DataFrame) -> dict[str, str | None]:
    """Map each field id to its request column. Raises if the catalog is empty or an entry is incomplete."""
    mapped_df = map_fields_to_columns(fields_df).select(
        "field_id", "target_column", any_null(REPORT_FIELDS.required)
    )
    entries = collect_bounded(mapped_df, MAX_FIELDS, "report fields")
    if not entries:
        raise DataQualityError("the field catalog is empty")
    if any(is_incomplete for _, _, is_incomplete in entries):
        raise DataQualityError("an entry of the field catalog lacks its id or label")
    return {
        field_id: column
        for field_id, column, _ in sorted(entries, key=lambda entry: entry.field_id)
    }


@dataclass(frozen=True)
class Report:
    """Report pages and a mapping from each catalog field id to its request column (or None)."""

    pages: DataFrame
    catalog: Mapping[str, str | None]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Report:
        pages_df, fields_df = read_tables(spark, data_dir, REPORT_PAGES, REPORT_FIELDS)
        return cls(pages_df, load_catalog(fields_df))

    def of(self, env: str) -> Report:
        """Return the report filtered to one source system."""
        return Report(filter_by_environment(self.pages, env), self.catalog)

    def ids_of(self, *columns: str) -> list[str]:
        """Return the field ids that map to any of the given columns."""
        return [
            field_id for field_id, column in self.catalog.items() if column in columns
        ]

    def column_of(self, field_id_column: str) -> Column:
        """Look up the request column for the id in ``field_id_column``; null if unmapped."""
        column_map = map_from_arrays(
            string_array_literal(self.catalog.keys()),
            string_array_literal(self.catalog.values()),
        )
        return try_element_at(column_map, col(field_id_column))


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode each page's data array into rows with a ``row_no`` and ``cells`` keyed by field id.

    A page without rows is preserved as a single row with a null ``row_no``; ``readable`` distinguishes
    empty pages from invalid ones. Elements that are not JSON objects have null ``cells``.
    """
    passthrough_columns = [
        column for column in pages_df.columns if column != "response"
    ]
    rows_df = J.with_parsed_json(
        repartition_if_needed(pages_df), "response", _PAGE_SCHEMA
    ).select(
        *passthrough_columns,
        isnotnull("parsed.data").alias("readable"),
        col("parsed.data").alias("data"),
    )
    rows_df = rows_df.select(
        *passthrough_columns,
        "readable",
        posexplode_outer("data").alias("row_no", "cells"),
    )
    return rows_df.withColumn("row_no", col("row_no") + 1)


def scan_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as 'ok', 'empty', 'no_data' or 'malformed', and count its rows, cells and empty cells."""
    pages_df = J.with_parsed_json(
        read_table(spark, data_dir, REPORT_PAGES), "response", "variant"
    )
    pages_df = pages_df.withColumn(
        "data", J.try_cast_variant(col("parsed"), _PAGE_SCHEMA)["data"]
    )

    def sum_per_page(count_fn: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast("bigint")
        return coalesce(
            aggregate(
                "data", zero, lambda acc, row: acc + coalesce(count_fn(row), zero)
            ),
            zero,
        )

    def is_empty(cell: Column) -> Column:
        return coalesce(J.as_text(cell["value"]), lit("")) == ""

    status = (
        when(isnull("parsed"), "malformed")
        .when(isnull("data"), "no_data")
        .when(size("data") == 0, "empty")
        .otherwise("ok")
    )
    return pages_df.select(
        "page_id",
        "source_env",
        status.alias("page_status"),
        sum_per_page(lambda row: lit(1)).alias("row_count"),
        sum_per_page(lambda row: array_size(map_keys(row))).alias("cell_count"),
        sum_per_page(lambda row: array_size(F.filter(map_values(row), is_empty))).alias(
            "empty_cells"
        ),
    )


def normalize_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text field labels to column names and flag case-insensitive name collisions."""
    fields_df = read_table(spark, data_dir, REPORT_FIELDS)
    load_catalog(fields_df)
    mapped_df = map_fields_to_columns(fields_df).withColumn(
        "folded", ascii_lower("camel_name")
    )
    collisions_df = mapped_df.groupBy("folded").agg((count("*") > 1).alias("collides"))
    return join_lookup(mapped_df, collisions_df, ["folded"]).select(
        "field_id", "camel_name", "target_column", "collides"
    )


def detect_field_drift(report: Report) -> DataFrame:
    """Return the row count and mapping status for each source system and field id."""
    usage_df = explode_pages(report.pages).select(
        "source_env", explode_outer(map_keys("cells")).alias("field_id")
    )
    catalog_df = (
        report.pages.select("source_env")
        .distinct()
        .withColumn("field_id", explode(string_array_literal(report.catalog)))
    )
    counts_df = (
        usage_df.withColumn("used", lit(True))
        .unionByName(catalog_df.withColumn("used", lit(False)))
        .filter(isnotnull("field_id"))
        .groupBy("source_env", "field_id")
        .agg(
            count_if("used").alias("row_count"), bool_and("used").alias("uncatalogued")
        )
        .withColumn("target_column", report.column_of("field_id"))
    )
    # Give each unmapped id its own window partition, so partition size is bounded by the catalog size.
    target_window = Window.partitionBy(
        "source_env", "target_column", when(isnull("target_column"), col("field_id"))
    )
    status = (
        when(col("uncatalogued"), "uncatalogued")
        .when(col("row_count") == 0, "unused")
        .when(isnull("target_column"), "no_column")
        .when(count_if(col("row_count") > 0).over(target_window) > 1, "collision")
        .otherwise("mapped")
    )
    return counts_df.select(
        "source_env",
        "field_id",
        "target_column",
        "row_count",
        status.alias("field_status"),
    )


def report_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field id's status per source system. Any status except 'mapped' or 'unused' would block a load."""
    return detect_field_drift(Report.read(spark, data_dir))
