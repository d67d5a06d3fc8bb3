"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docketry import schemas
from docketry.frames import from_records
from docketry.plain_sql import load_statement
from docketry.schemas import Table
from docketry.sources.tables import table_path

INPUTS = (
    *schemas.EXPORTS,
    schemas.REPORT_PAGES,
    schemas.REPORT_FIELDS,
    *schemas.RAW_TABLES,
)

# These columns are compared as parsed JSON rather than raw strings.
JSON_COLUMNS = {"default_demand_config", "claim_set_up_assignee"}

# Disable partition coalescing and automatic broadcast joins so small inputs run like large ones.
CLUSTER_LIKE_CONFIG = {
    "adaptive.coalescePartitions.enabled": False,
    "autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_parquet(path: Path | str, table: Table, records: Iterable[dict]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_data_dir(data_dir: Path, records: Mapping[Table, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables without records are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUTS:
        write_parquet(table_path(str(data_dir), table), table, records.get(table, []))
    return str(data_dir)


def make_df(spark: SparkSession, table: Table, records: Iterable[dict]) -> DataFrame:
    return from_records(spark, records, table.ddl)


def collect_tuples(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in df.select(*columns or "*").collect()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, sql_settings: Mapping[str, object]):
    """Temporarily override ``spark.sql.*`` settings, restoring them on exit."""
    original_settings = {
        name: spark.conf.get(f"spark.sql.{name}", None) for name in sql_settings
    }
    for name, value in sql_settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(f"spark.sql.{name}")
            else:
                spark.conf.set(f"spark.sql.{name}", value)


def run_plain_sql(data_dir: Path | str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUTS:
            path = table_path(str(data_dir), table)
            conn.read_parquet(
                f"{path}/*.parquet" if Path(path).is_dir() else path
            ).create_view(Path(path).stem)
        return conn.sql(load_statement(name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return frozenset((key, _normalize_value(item)) for key, item in value.items())
    return value


def _try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return text


def _to_multiset(table: pa.Table) -> Counter:
    def normalize_cell(column: str, value):
        if isinstance(value, float):
            value = float(f"{value:.11g}")
        return _normalize_value(
            _try_parse_json(value) if column in JSON_COLUMNS else value
        )

    return Counter(
        tuple(normalize_cell(*item) for item in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_schema = [(name, _ARROW_TYPES[dtype]) for name, dtype in actual.dtypes]
    assert actual_schema == [(field.name, field.type) for field in expected.schema]
    actual_rows = _to_multiset(actual.toArrow())
    expected_rows = _to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=str)
    missing = sorted(expected_rows - actual_rows, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
