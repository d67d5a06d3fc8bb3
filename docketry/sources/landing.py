"""Ingest the files delivered by one source system into a data directory that the jobs can read.

    <delivery>/document_items/    JSON Lines files; likewise metadata_items, template_items and audit_items
    <delivery>/report_pages/      one saved report response per file
    <delivery>/report_fields.json the field catalog: a JSON array of {"id": ..., "label": ...}

Lines and pages are not parsed or filtered here. Malformed ones are landed as is and reported by downstream loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, unix_seconds

from docketry.frames import run_concurrently
from docketry.functions.times import from_epoch
from docketry.operators.quality import conform_to_schema
from docketry.schemas import EXPORTS, REPORT_FIELDS, REPORT_PAGES, Table
from docketry.sources.exports import read_json_lines, strict_reader
from docketry.sources.tables import table_path


def _arrival_timestamp() -> Column:
    return from_epoch(unix_seconds("_metadata.file_modification_time"))


def land_delivery(
    spark: SparkSession,
    delivery_dir: str,
    env: str,
    data_dir: str,
    row_limit: int | None = None,
) -> None:
    """Write the delivery's six inputs to a new data directory.

    For trial loads, ``row_limit`` limits the number of lines or pages per input.
    """

    def add_ingestion_metadata(
        df: DataFrame, id_column: str, timestamp_column: str
    ) -> DataFrame:
        df = df.withColumns(
            {
                timestamp_column: _arrival_timestamp(),
                "source_env": lit(env),
                "scan_segment": lit(0),
            }
        )
        return (df if row_limit is None else df.limit(row_limit)).withColumn(
            id_column, monotonically_increasing_id()
        )

    input_dfs = {
        export: add_ingestion_metadata(
            read_json_lines(spark, f"{delivery_dir}/{export.name}"),
            "line_id",
            "written_at",
        )
        for export in EXPORTS
    }
    pages_df = (
        strict_reader(spark)
        .text(f"{delivery_dir}/report_pages", wholetext=True)
        .withColumnRenamed("value", "response")
    )
    input_dfs[REPORT_PAGES] = add_ingestion_metadata(pages_df, "page_id", "fetched_at")
    catalog_reader = (
        strict_reader(spark)
        .schema("id string, label string")
        .options(multiLine=True, mode="FAILFAST")
    )
    input_dfs[REPORT_FIELDS] = catalog_reader.json(
        f"{delivery_dir}/report_fields.json"
    ).toDF(*REPORT_FIELDS.columns)

    def write_table(table: Table) -> None:
        conform_to_schema(input_dfs[table], table).write.parquet(
            table_path(data_dir, table)
        )

    run_concurrently(spark, write_table, input_dfs)
