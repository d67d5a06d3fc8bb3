"""Recompute the four marts from the raw tables and publish them atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.frames import from_records
from docketry.jobs.load import StagedLoad, stage_table, stage_tables
from docketry.plans.marts import archived_mart, summarize_marts, uploaded_mart
from docketry.schemas import (
    CURATED_REQUESTS,
    DEMANDS_ARCHIVED,
    DEMANDS_SUMMARY,
    DEMANDS_UPLOADED,
    MARTS,
    RAW_TABLES,
    REQUESTS,
)
from docketry.sinks.warehouse import Warehouse
from docketry.sources.tables import read_table, create_scratch_warehouse

JOB = "refresh_marts"


def rebuild_marts(warehouse: Warehouse, run_id: str = "") -> StagedLoad:
    """Overwrite all four marts, or none if any has a duplicate key. Readers see the old versions until publication."""
    release = warehouse.release()
    release.base.require(RAW_TABLES)
    cases, metadata, templates, audit, requests = map(release.read, RAW_TABLES)
    mart_dfs = {
        DEMANDS_ARCHIVED: archived_mart(cases, metadata, templates, audit),
        DEMANDS_UPLOADED: uploaded_mart(cases, metadata, templates),
        CURATED_REQUESTS: requests,
    }
    load = stage_tables(release, mart_dfs)
    summary_df = summarize_marts(
        release.read(DEMANDS_UPLOADED), release.read(DEMANDS_ARCHIVED)
    )
    return (load + stage_table(release, DEMANDS_SUMMARY, summary_df)).finish(
        JOB, run_id
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts from the stored tables and return each mart's build metrics and visible row count."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RAW_TABLES)
    load = rebuild_marts(warehouse)
    mart_names = (
        "demands_archived",
        "demands_uploaded",
        "curated_requests",
        "demands_summary",
    )
    return from_records(
        spark,
        (
            {
                "mart": name,
                **counters,
                "published": not load.problems,
                "visible_rows": visible_rows,
            }
            for name, counters, visible_rows in zip(
                mart_names, load.counters, warehouse.snapshot().row_counts(MARTS)
            )
        ),
        "mart string, built_rows bigint, repeated_keys bigint, published boolean, visible_rows bigint",
    )


def curated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requests for analysts after validating keys. Waived requests are kept and values are not cleaned."""
    warehouse = Warehouse.scratch(spark)
    requests = read_table(spark, data_dir, REQUESTS)
    stage_table(warehouse.release(), CURATED_REQUESTS, requests).or_raise().finish(
        "curated_requests"
    )
    return warehouse.read(CURATED_REQUESTS)
