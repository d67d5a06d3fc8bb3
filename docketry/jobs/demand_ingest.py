"""Load the four item exports into the raw tables and reconcile row counts."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from docketry.frames import from_records, run_concurrently, union_all
from docketry.jobs.load import StagedLoad, check_emptied_tables
from docketry.operators.quality import any_null, null_columns
from docketry.plans.audit import audit_rows, flatten_audit
from docketry.plans.cases import flatten_documents
from docketry.plans.metadata import flatten_metadata, parse_metadata_rows
from docketry.plans.outcomes import BUILT, OUTCOMES, SKIPPED, filter_invalid_lines
from docketry.plans.templates import flatten_templates, template_rows
from docketry.schemas import (
    AUDIT,
    AUDIT_ITEMS,
    CASES,
    DEMAND_TABLES,
    METADATA,
    METADATA_ITEMS,
    REJECTS,
    TEMPLATE_ITEMS,
    TEMPLATES,
    Table,
)
from docketry.sinks.warehouse import Release, Warehouse
from docketry.sources.tables import Exports, environments, read_tables

JOB = "demand_ingest"


def flatten_exports(exports: Exports) -> dict[Table, DataFrame]:
    """Map each raw table to its flattened export, with every line's outcome and parsed columns."""
    return {
        CASES: flatten_documents(exports.documents),
        METADATA: flatten_metadata(exports.metadata),
        TEMPLATES: flatten_templates(exports.templates),
        AUDIT: flatten_audit(exports.audit),
    }


@dataclass(frozen=True)
class TableLoad:
    """Load metrics for one export: scanned = unreadable + skipped + rejected + built."""

    table_name: str
    scanned: int
    unreadable: int
    skipped: int
    rejected: int
    built: int
    null_violations: int
    written_rows: int

    @property
    def problems(self) -> list[str]:
        """Errors that block publishing. Rejected items are only quarantined; unreadable lines mean a corrupt export."""
        checks = {
            f"{self.unreadable} lines are unreadable": self.unreadable,
            f"{self.null_violations} rows lack a required value": self.null_violations,
            f"{self.written_rows} rows stored, {self.built} built": self.written_rows
            != self.built,
        }
        return [
            f"{self.table_name}: {message}"
            for message, failed in checks.items()
            if failed
        ]


def write_partitioned_by_outcome(
    release: Release, table: Table, lines_df: DataFrame
) -> tuple[list[str], list[str]]:
    """Write built rows and invalid lines in a single pass, so that items are parsed only once.

    Return the table directories and the reject directories. Files in both contain the union of the two schemas;
    readers apply their declared schema and see only its columns.
    """
    is_built = col("outcome") == BUILT
    lines_df = lines_df.filter(col("outcome") != SKIPPED).withColumn(
        "table_name", lit(table.short_name)
    )
    reject_columns = [
        when(~is_built, col(name)).alias(name)
        for name in REJECTS.columns
        if name not in table.types
    ]
    output_df = lines_df.select("outcome", *table.columns, *reject_columns)
    partition_dirs = release.write_split(table, output_df, by="outcome")
    table_dirs = [partition_dirs.pop(BUILT)] if BUILT in partition_dirs else []
    return table_dirs, list(partition_dirs.values())


def stage_demands(exports: Exports, warehouse: Warehouse) -> StagedLoad:
    """Stage and validate the four tables and their rejects without publishing them."""
    release = warehouse.release()
    flattened = flatten_exports(exports)

    def stage_table(table: Table) -> tuple[TableLoad, list[str]]:
        observation = Observation()
        lines_df = flattened[table].observe(
            observation,
            count("*").alias("scanned"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            count_if((col("outcome") == BUILT) & any_null(table.required)).alias(
                "null_violations"
            ),
        )
        table_dirs, reject_dirs = write_partitioned_by_outcome(release, table, lines_df)
        release.assign(table, table_dirs)
        return (
            TableLoad(
                table.short_name,
                **observation.get,
                written_rows=release.read(table).count(),
            ),
            reject_dirs,
        )

    staged = run_concurrently(warehouse.spark, stage_table, flattened)
    release.assign(
        REJECTS, [directory for _, reject_dirs in staged for directory in reject_dirs]
    )
    loads = [load for load, _ in staged]
    problems = [
        problem for load in loads for problem in load.problems
    ] + check_emptied_tables(release, flattened)
    return StagedLoad(release, [asdict(load) for load in loads], problems)


def ingest_demands(
    exports: Exports, env: str, warehouse: Warehouse, run_id: str = ""
) -> StagedLoad:
    """Atomically overwrite the warehouse's four demand tables with one source system's exports."""
    return stage_demands(exports.of(env), warehouse).finish(JOB, run_id)


def demand_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source system into its own scratch warehouse and return line counts by table and outcome."""
    exports = Exports.read(spark, data_dir)

    def load_env(env: str) -> list[dict]:
        warehouse = Warehouse.scratch(spark)
        load = ingest_demands(exports, env, warehouse)
        row_counts = warehouse.snapshot().row_counts(DEMAND_TABLES)
        return [
            {
                "source_env": env,
                **counters,
                "published": not load.problems,
                "stored_rows": row_count,
            }
            for counters, row_count in zip(load.counters, row_counts)
        ]

    env_metrics = run_concurrently(spark, load_env, environments(*exports.all()))
    return from_records(
        spark,
        chain.from_iterable(env_metrics),
        "source_env string, table_name string, scanned bigint, unreadable bigint, skipped bigint, "
        "rejected bigint, built bigint, null_violations bigint, published boolean, stored_rows bigint",
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count built and failed items, history entries, incomplete templates and audit payloads per source system."""
    is_built = col("outcome") == BUILT
    metrics_by_table = {
        CASES: {"documents_built": is_built, "documents_failed": ~is_built},
        METADATA: {
            "metadata_built": is_built,
            "metadata_failed": ~is_built,
            "received_entries": when(is_built, array_size("received_times")),
            "archived_entries": when(is_built, array_size("archived_times")),
        },
        TEMPLATES: {"incomplete_templates": is_built & (size("missing_fields") > 0)},
        AUDIT: {
            "valid_payloads": is_built & col("has_payload"),
            "missing_payloads": is_built & ~col("has_payload"),
        },
    }
    line_metrics_df = union_all(
        lines_df.select(
            "source_env",
            *(
                expr.cast("bigint").alias(name)
                for name, expr in metrics_by_table[table].items()
            ),
        )
        for table, lines_df in flatten_exports(Exports.read(spark, data_dir)).items()
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for metrics in metrics_by_table.values()
        for name in metrics
    ]
    return line_metrics_df.groupBy("source_env").agg(*agg_exprs).fillna(0)


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from all four exports that a load would quarantine, with the reason and raw text."""
    return union_all(
        filter_invalid_lines(lines_df)
        .withColumn("table_name", lit(table.short_name))
        .select(*REJECTS.columns)
        for table, lines_df in flatten_exports(Exports.read(spark, data_dir)).items()
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line and column of each not-null violation, to debug an ingest refused for missing values."""
    metadata_df, templates_df, audit_df = read_tables(
        spark, data_dir, METADATA_ITEMS, TEMPLATE_ITEMS, AUDIT_ITEMS
    )
    parsed_tables = {
        METADATA: parse_metadata_rows(metadata_df),
        TEMPLATES: template_rows(templates_df),
        AUDIT: audit_rows(audit_df),
    }
    return union_all(
        df.select(
            lit(table.short_name).alias("table_name"),
            "line_id",
            explode(null_columns(table.required)).alias("column_name"),
            "source_env",
        )
        for table, df in parsed_tables.items()
    )
