"""Read job input tables with their declared schemas.

A *data directory* holds one Parquet file or directory per table, named ``<table>.parquet``; the stored raw tables
are named ``raw_cases.parquet`` and so on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry import schemas
from docketry.frames import collect_bounded, union_all
from docketry.schemas import Table
from docketry.sinks.warehouse import Warehouse
from docketry.storage import qualify_path

PROD_ENV = "prod"
MAX_ENVIRONMENTS = 1_000


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name.replace('.', '_')}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a data directory or, if ``data_dir`` is a warehouse, from its current release."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.number:
        return list(map(snapshot.require(tables).read, tables))
    return [
        spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``data_dir``, without modifying the originals."""
    source_snapshot = Warehouse(spark, data_dir).snapshot()
    release = Warehouse.scratch(spark).release()
    for table in tables:
        if source_snapshot.number:
            release.assign(
                table,
                map(
                    source_snapshot.warehouse.resolve,
                    source_snapshot.require([table]).folders(table),
                ),
            )
        else:
            release.assign(table, [qualify_path(spark, table_path(data_dir, table))])
    return release.publish("adopt_tables").warehouse


def filter_by_environment(df: DataFrame, env: str) -> DataFrame:
    return df.filter(col("source_env") == env)


def environments(*dfs: DataFrame) -> list[str]:
    """Return the distinct source systems across all inputs, sorted by name."""
    envs_df = union_all(df.select("source_env") for df in dfs).distinct()
    return sorted(
        row.source_env
        for row in collect_bounded(envs_df, MAX_ENVIRONMENTS, "source systems")
    )


@dataclass(frozen=True)
class Exports:
    """The four item exports: one row per line, with ``line_id``, ``source_env`` and the JSON ``item``."""

    documents: DataFrame
    metadata: DataFrame
    templates: DataFrame
    audit: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Exports:
        return cls(*read_tables(spark, data_dir, *schemas.EXPORTS))

    def all(self) -> tuple[DataFrame, ...]:
        return self.documents, self.metadata, self.templates, self.audit

    def of(self, env: str) -> Exports:
        """Return the exports filtered to one source system."""
        return Exports(
            *(filter_by_environment(lines_df, env) for lines_df in self.all())
        )
