"""Compute how a batch of exports would change the uploaded mart and previously issued invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from docketry.functions.text import null_to_empty
from docketry.functions.times import month_of
from docketry.operators.merge import diff_snapshots
from docketry.plans.deliveries import (
    Tables,
    delivered_rows,
    incoming_rows,
    touched_states,
)
from docketry.plans.marts import uploaded_mart
from docketry.schemas import CASES, DEMANDS_UPLOADED, METADATA, TEMPLATES, Table
from docketry.sinks.warehouse import Warehouse
from docketry.sources.tables import PROD_ENV, Exports, read_tables

# Months before this one have been invoiced.
FIRST_OPEN_MONTH = "2025-01"

UPLOADED_CHANGES = Table(
    "curated.demands_uploaded_changes",
    {
        "change_type": "string",
        "changed_columns": "array<string>",
        **DEMANDS_UPLOADED.types,
    },
    key=("document_id",),
)


def compute_uploaded_changes(
    exports: Exports, stored_tables: Tables, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Diff the uploaded mart before and after merging ``exports`` into the stored cases, metadata and templates."""
    before, after = touched_states(
        stored_tables, incoming_rows(delivered_rows(exports), stored_tables)
    )
    return diff_snapshots(
        uploaded_mart(*before, columns), uploaded_mart(*after, columns), "document_id"
    )


def find_restatements(
    billed_df: DataFrame, changes_df: DataFrame, first_open_month: str
) -> DataFrame:
    """Return the invoiced (month, firm) pairs in ``billed_df`` that gain or lose demands through ``changes_df``."""
    invoice_keys = [
        month_of("demand_uploaded_date").alias("month"),
        null_to_empty("sending_firm"),
    ]

    def build_invoice_key(side: str) -> Column:
        key = struct(
            month_of(f"{side}.demand_uploaded_date").alias("month"),
            coalesce(f"{side}.sending_firm", lit("")).alias("sending_firm"),
        )
        return when(isnotnull(side), key)

    key_pairs_df = changes_df.select(
        build_invoice_key("old").alias("old"), build_invoice_key("new").alias("new")
    )
    changed_keys_df = key_pairs_df.filter("old IS DISTINCT FROM new").select(
        posexplode(array("old", "new")).alias("is_new", "line")
    )
    adjustments_df = (
        changed_keys_df.filter(col("line.month") < first_open_month)
        .groupBy("line.month", "line.sending_firm")
        .agg(
            count_if(col("is_new") == 1).alias("added"),
            count_if(col("is_new") == 0).alias("removed"),
        )
    )
    totals_df = billed_df.groupBy(*invoice_keys).agg(count("*").alias("billed"))
    return (
        adjustments_df.join(totals_df, ["month", "sending_firm"], "left")
        .fillna({"billed": 0})
        .selectExpr(
            "month",
            "sending_firm",
            "billed",
            "billed + added - removed AS restated",
            "added",
            "removed",
        )
    )


def _read_mart_inputs(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    tables = (CASES, METADATA, TEMPLATES)
    return dict(zip(tables, read_tables(spark, data_dir, *tables)))


def uploaded_mart_changes(
    spark: SparkSession, data_dir: str, env: str = PROD_ENV
) -> DataFrame:
    """Publish the uploaded mart's change set, with new row values, to a scratch warehouse and read back a summary."""
    changes_df = compute_uploaded_changes(
        Exports.read(spark, data_dir).of(env), _read_mart_inputs(spark, data_dir)
    )
    summary_columns = ["document_id", "change_type", "changed_columns"]
    release = Warehouse.scratch(spark).release()
    release.replace(UPLOADED_CHANGES, changes_df.select(*summary_columns, "new.*"))
    return (
        release.publish("uploaded_mart_changes")
        .read(UPLOADED_CHANGES)
        .select(*summary_columns)
    )


def invoice_restatements(
    spark: SparkSession,
    data_dir: str,
    env: str = PROD_ENV,
    first_open_month: str = FIRST_OPEN_MONTH,
) -> DataFrame:
    """Return the issued invoices that the exports would restate, with counts of added and removed demands."""
    stored_tables = _read_mart_inputs(spark, data_dir)
    stored_tables[CASES] = stored_tables[CASES].select(
        *CASES.columns_through(["sending_firm"])
    )
    columns = ("document_id", "demand_uploaded_date", "sending_firm")
    changes_df = compute_uploaded_changes(
        Exports.read(spark, data_dir).of(env), stored_tables, columns
    )
    return find_restatements(
        uploaded_mart(*stored_tables.values(), columns), changes_df, first_open_month
    )
