"""Load the verification report into the raw requests table if its pages, fields and keys pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from docketry.frames import from_records, run_concurrently
from docketry.jobs.load import StagedLoad, stage_table
from docketry.plans.requests import (
    flatten_report,
    has_cell,
    has_unmapped_or_duplicate_cells,
)
from docketry.schemas import REQUESTS
from docketry.sinks.warehouse import Warehouse
from docketry.sources.report import Report
from docketry.sources.tables import environments

JOB = "request_ingest"

# Each column must have a cell in at least one row; otherwise the report is empty or the wrong report.
EXPECTED_COLUMNS = (
    "customer_close_datetime",
    "verify_close_datetime_overide",
    "verify_start_datetime",
    "verify_close_datetime",
    "claim_set_up_start_date",
    "claim_set_up_close_date",
)

_FAULT_MESSAGES = {
    "bad_pages": "pages are unreadable",
    "bad_field_rows": "rows have a field that fills no column, or two fields for one",
    "missing_columns": "expected columns are in no row",
}


def stage_requests(report: Report, warehouse: Warehouse) -> StagedLoad:
    """Stage and validate the requests table, collecting the report's data quality metrics in the same pass."""
    observation = Observation()
    missing_flags = [
        (count_if(has_cell(report, column)) == 0).cast("int")
        for column in EXPECTED_COLUMNS
    ]
    report_df = flatten_report(report).observe(
        observation,
        count_if(coalesce("row_no", lit(1)) == 1).alias("page_count"),
        count_if(~col("readable")).alias("bad_pages"),
        count_if(has_unmapped_or_duplicate_cells(report)).alias("bad_field_rows"),
        sum(missing_flags).alias("missing_columns"),
    )
    load = stage_table(
        warehouse.release(), REQUESTS, report_df.filter(isnotnull("row_no"))
    )
    metrics = observation.get
    report_errors = [
        f"report: {metrics[name]} {message}"
        for name, message in _FAULT_MESSAGES.items()
        if metrics[name]
    ]
    return StagedLoad(
        load.release,
        [{**load.counters[0], **metrics}],
        [*report_errors, *load.problems],
    )


def ingest_requests(
    report: Report, env: str, warehouse: Warehouse, run_id: str = ""
) -> StagedLoad:
    """Overwrite the requests table with one source environment's report, unless validation fails."""
    return stage_requests(report.of(env), warehouse).finish(JOB, run_id)


def request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source environment's report into its own scratch warehouse and return the validation metrics."""
    report = Report.read(spark, data_dir)

    def ingest_environment(env: str) -> dict:
        warehouse = Warehouse.scratch(spark)
        load = ingest_requests(report, env, warehouse)
        (counters,) = load.counters
        return {
            **counters,
            "source_env": env,
            "source_rows": counters["built_rows"],
            "null_ids": counters["null_violations"],
            "repeated_ids": counters["repeated_keys"],
            "published": not load.problems,
            "stored_rows": warehouse.read(REQUESTS).count(),
        }

    return from_records(
        spark,
        run_concurrently(spark, ingest_environment, environments(report.pages)),
        "source_env string, page_count bigint, bad_pages bigint, source_rows bigint, bad_field_rows bigint, "
        "null_ids bigint, repeated_ids bigint, missing_columns int, published boolean, stored_rows bigint",
    )
