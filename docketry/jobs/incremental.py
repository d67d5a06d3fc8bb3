"""Incrementally merge a batch of exports into an existing warehouse, avoiding a full reload."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from docketry.frames import run_concurrently, union_all
from docketry.jobs.demand_ingest import flatten_exports
from docketry.jobs.load import StagedLoad, stage_table
from docketry.operators.quality import inspect
from docketry.plans import deliveries, marts
from docketry.plans.cases import parse_case_rows
from docketry.plans.metadata import parse_metadata_rows
from docketry.plans.outcomes import OUTCOMES, built, filter_invalid_lines
from docketry.schemas import (
    CASES,
    DEMAND_TABLES,
    DEMANDS_ARCHIVED,
    DEMANDS_SUMMARY,
    DEMANDS_UPLOADED,
    DOCUMENT_ITEMS,
    MART_INPUTS,
    METADATA,
    METADATA_ITEMS,
    REJECTS,
    REQUESTS,
    Table,
)
from docketry.sinks.warehouse import Release, Warehouse
from docketry.sources.report import Report
from docketry.sources.tables import (
    PROD_ENV,
    Exports,
    filter_by_environment,
    read_table,
    create_scratch_warehouse,
)
from docketry.storage import materialize, materialized


def with_merge_action(table: Table) -> Table:
    """Add ``merge_action`` to a table definition. Readers using the original definition do not see the column."""
    return replace(table, types={**table.types, "merge_action": "string"})


def merge_table(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame
) -> StagedLoad:
    """Upsert incoming rows. The previous version stays published until the merged table passes validation."""
    release = warehouse.release()
    release.base.require([table])
    merged_df = deliveries.merged(table, release.read(table), incoming_df)
    return stage_table(release, with_merge_action(table), merged_df).finish(
        f"merge_{table.short_name}"
    )


def apply_summary_deltas(
    release: Release, deltas_df: DataFrame, summary_table: Table = DEMANDS_SUMMARY
) -> None:
    """Apply signed deltas to the stored summary. Month partitions with no net change are not rewritten."""
    with materialized(marts.sum_entries(deltas_df)) as net_df:
        release.rewrite_parts(
            summary_table,
            net_df,
            lambda existing_df: marts.sum_entries(existing_df.unionByName(net_df)),
        )


def publish_summary(warehouse: Warehouse) -> None:
    """Rebuild and publish the summary of the demand tables, partitioned by month."""
    release = warehouse.release()
    release.replace(
        DEMANDS_SUMMARY, marts.summarize_raw_tables(*map(release.read, DEMAND_TABLES))
    )
    release.publish("publish_summary")


def apply_exports(
    exports: Exports, env: str, warehouse: Warehouse, run_id: str = ""
) -> StagedLoad:
    """Merge the exports into the four demand tables and incrementally update the summary and demand marts.

    New rows are appended, and only files containing an updated row are rewritten. Unreadable and rejected lines do
    not fail the load; they are counted and appended to the rejects table. All tables are published atomically, so
    reapplying the same exports leaves counts unchanged. A stale summary is rebuilt first. A demand mart that is
    stale, or that would get a duplicate key, is skipped and reported in ``stale_marts``.
    """
    if (
        not warehouse.snapshot()
        .require(DEMAND_TABLES)
        .is_current(DEMANDS_SUMMARY, DEMAND_TABLES)
    ):
        publish_summary(warehouse)
    spark = warehouse.spark
    release = warehouse.release()
    existing = {table: release.read(table) for table in DEMAND_TABLES}
    flattened = flatten_exports(exports.of(env))
    lines = dict(
        zip(
            existing,
            run_concurrently(
                spark,
                lambda table: _materialize_parsed_lines(table, flattened[table]),
                existing,
            ),
        )
    )
    incoming = deliveries.incoming_rows(
        {table: built(df) for table, df in lines.items()}, existing
    )
    steps = [
        partial(_stage_marts, release, existing, incoming),
        partial(_stage_rejects, release, lines),
        *(
            partial(_stage_merge, release, table, lines[table], incoming[table])
            for table in existing
        ),
    ]
    return sum(
        run_concurrently(spark, lambda step: step(), steps), StagedLoad(release)
    ).finish("apply_exports", run_id)


def _materialize_parsed_lines(table: Table, lines: DataFrame) -> DataFrame:
    """Materialize flattened lines as a scratch table, keeping the raw text only for invalid lines."""
    raw_text = when(isnotnull("reject_reason"), col("item"))
    tagged_df = lines.withColumns(
        {"item": raw_text, "table_name": lit(table.short_name)}
    )
    return materialize(
        tagged_df.select("outcome", "written_at", *table.columns, *REJECTS.columns)
    )


def _stage_merge(
    release: Release, table: Table, lines: DataFrame, incoming_df: DataFrame
) -> StagedLoad:
    outcome_counts = dict.fromkeys(OUTCOMES, 0) | dict(
        lines.groupBy("outcome").count().collect()
    )
    row_count, problems = incoming_df.count(), []
    if row_count:
        if table in deliveries.MERGE_KEYS:
            release.remove_keys(
                table, incoming_df.select(*deliveries.MERGE_KEYS[table])
            )
        problems = inspect(release.append(table, incoming_df), table).problems(
            row_count
        )
    counters = {
        "table_name": table.short_name,
        "scanned": sum(outcome_counts.values()),
        **outcome_counts,
        "merged": row_count,
    }
    return StagedLoad(release, [counters], problems)


def _stage_rejects(release: Release, lines: deliveries.Tables) -> StagedLoad:
    rejects_df = union_all(
        filter_invalid_lines(df).select(*REJECTS.columns) for df in lines.values()
    )
    with materialized(rejects_df.subtract(release.read(REJECTS))) as new_rejects_df:
        if not new_rejects_df.isEmpty():
            release.append(REJECTS, new_rejects_df)
    return StagedLoad(release)


def _stage_marts(
    release: Release, existing: deliveries.Tables, incoming: deliveries.Tables
) -> StagedLoad:
    before, after = deliveries.touched_states(existing, incoming)
    removed_df, added_df = (
        marts.build_summary_entries(
            marts.get_demand_states(cases, metadata),
            templates,
            marts.find_tied_documents(audit),
        )
        for cases, metadata, templates, audit in (before, after)
    )
    apply_summary_deltas(
        release, added_df.unionByName(marts.negate_entries(removed_df))
    )
    for mart, build_mart in (
        (DEMANDS_UPLOADED, marts.uploaded_mart),
        (DEMANDS_ARCHIVED, marts.archived_mart),
    ):
        if release.base.is_current(mart, MART_INPUTS[mart]):
            with materialized(
                build_mart(*after[: len(MART_INPUTS[mart])])
            ) as updates_df:
                if not inspect(updates_df, mart).repeated_keys:
                    release.remove_keys(mart, before[0].select("document_id"))
                    release.append(mart, updates_df)
    return StagedLoad(release)


def _trial_merge(
    spark: SparkSession, data_dir: str, table: Table, incoming_df: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, table)
    merge_table(warehouse, table, incoming_df).or_raise()
    return warehouse.read(with_merge_action(table))


def upsert_cases(spark: SparkSession, data_dir: str, env: str = PROD_ENV) -> DataFrame:
    """Return the cases table after upserting new and corrected document versions."""
    lines = filter_by_environment(read_table(spark, data_dir, DOCUMENT_ITEMS), env)
    return _trial_merge(
        spark, data_dir, CASES, deliveries.incoming_cases(parse_case_rows(lines))
    )


def upsert_metadata(
    spark: SparkSession, data_dir: str, env: str = PROD_ENV
) -> DataFrame:
    """Return the metadata table after upserting the latest exported state of each demand."""
    lines = filter_by_environment(read_table(spark, data_dir, METADATA_ITEMS), env)
    return _trial_merge(
        spark,
        data_dir,
        METADATA,
        deliveries.incoming_metadata(parse_metadata_rows(lines)),
    )


def upsert_requests(
    spark: SparkSession, data_dir: str, env: str = PROD_ENV
) -> DataFrame:
    """Return the requests table after upserting new and changed report rows."""
    report = Report.read(spark, data_dir).of(env)
    return _trial_merge(spark, data_dir, REQUESTS, deliveries.incoming_requests(report))


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, env: str = PROD_ENV
) -> DataFrame:
    """Build the monthly summary from the stored tables, apply the exports, and return the updated summary."""
    warehouse = create_scratch_warehouse(spark, data_dir, *DEMAND_TABLES)
    publish_summary(warehouse)
    apply_exports(Exports.read(spark, data_dir), env, warehouse).or_raise()
    return warehouse.read(DEMANDS_SUMMARY)
