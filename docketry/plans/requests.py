"""Parse report rows into named, typed and cleaned request columns.

A row maps field ids to ``{"value": ...}`` cells, and the field catalog maps each id to a column. A column is
null if the row has no cell for it, has several, or has a value that cannot be cast to its type. Unmapped cells are
ignored here; the ingest job rejects them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    size,
    transform,
    try_element_at,
    when,
)

from docketry.functions import json_values as J
from docketry.functions.cells import is_blank_money, is_blank_time, money, wall_clock
from docketry.functions.numbers import to_double, whole
from docketry.functions.reuse import evaluate_once
from docketry.functions.text import string_array_literal
from docketry.schemas import POLICY_LIMITS, REQUESTS
from docketry.sources.report import Report, explode_pages

CREATED = "request_created_datetime"
CLOSED = "customer_close_datetime"

DATE_COLUMNS = [
    column for column, data_type in REQUESTS.types.items() if data_type == "date"
]
TIME_COLUMNS = [
    column
    for column, data_type in REQUESTS.types.items()
    if data_type == "timestamp_ntz"
]

# Cell value parser for each request column type.
_CLEANERS = {
    "string": J.as_text,
    "boolean": J.as_boolean,
    "bigint": lambda value: evaluate_once(J.as_text(value), whole),
    "double": lambda value: evaluate_once(J.as_text(value), to_double),
    "money": lambda value: evaluate_once(J.as_text(value), money),
    "timestamp_ntz": lambda value: wall_clock(J.as_text(value)),
    "date": lambda value: wall_clock(J.as_text(value)).cast("date"),
}


def is_waived() -> Column:
    """Return whether staff flagged the request as excluded from billing and reporting. Null flags count as false."""
    return coalesce(
        col("exclude_from_reporting") | col("duplicate_request"), lit(False)
    )


def filter_reportable(requests: DataFrame) -> DataFrame:
    """Filter out waived requests."""
    return requests.filter(~is_waived())


def _present_field_ids(field_ids: Sequence[str]) -> Column:
    """Return the subset of ``field_ids`` present in the row's cells."""
    return F.filter(
        string_array_literal(field_ids),
        lambda field_id: map_contains_key("cells", field_id),
    )


def has_cell(report: Report, column: str) -> Column:
    """Return whether the row has a cell for the column, regardless of its value."""
    return size(_present_field_ids(report.ids_of(column))) > 0


def has_unmapped_or_duplicate_cells(report: Report) -> Column:
    """Return whether the row has an unmapped cell or multiple cells for the same column."""
    is_invalid = (
        size(
            array_except(
                map_keys("cells"),
                string_array_literal(report.ids_of(*REQUESTS.columns)),
            )
        )
        > 0
    )
    for column in REQUESTS.columns:
        if len(field_ids := report.ids_of(column)) > 1:
            is_invalid |= size(_present_field_ids(field_ids)) > 1
    return is_invalid


def _resolve_field_id(report: Report, column: str) -> Column:
    """Return the column's source field id for this row, or null if several are present."""
    field_ids = report.ids_of(column)
    if len(field_ids) > 1:
        return evaluate_once(
            _present_field_ids(field_ids),
            lambda present: when(size(present) == 1, present[0]),
        )
    return lit(field_ids[0]) if field_ids else lit(None).cast("string")


def flatten_report(report: Report) -> DataFrame:
    """Return the output of ``explode_pages`` with the 46 typed request columns added.

    Columns of the same type are cleaned together as an array. Cleaning them one by one would generate a method
    too large for the JVM to compile.
    """
    dtypes = {**REQUESTS.types, **dict.fromkeys(POLICY_LIMITS, "money")}
    groups = {
        dtype: [column for column in dtypes if dtypes[column] == dtype]
        for dtype in _CLEANERS
    }

    def clean_group(dtype: str) -> Column:
        field_ids = array(
            *(_resolve_field_id(report, column) for column in groups[dtype])
        )
        return transform(
            field_ids,
            lambda field_id: _CLEANERS[dtype](
                try_element_at("cells", field_id)["value"]
            ),
        )

    rows = explode_pages(report.pages)
    exprs = [
        f"_{dtype}[{groups[dtype].index(column)}] AS {column}"
        for column, dtype in dtypes.items()
    ]
    return rows.withColumns(
        {f"_{dtype}": clean_group(dtype) for dtype in groups}
    ).selectExpr(*rows.columns, *exprs)


def parse_request_rows(report: Report) -> DataFrame:
    """Return one typed row per report row."""
    return flatten_report(report).filter(isnotnull("row_no"))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the report to the requests table schema. Cells that cannot be cast become null."""
    return parse_request_rows(Report.read(spark, data_dir)).select(
        "page_id", "row_no", *REQUESTS.columns
    )


def _explode_cells(report: Report, columns: Sequence[str]) -> DataFrame:
    """Return one row per cell mapped to any of ``columns``, with its value as ``text``."""
    cells = explode_pages(report.pages).select(
        "page_id", "row_no", explode("cells").alias("field_id", "cell")
    )
    return cells.filter(col("field_id").isin(report.ids_of(*columns))).select(
        "page_id",
        "row_no",
        "field_id",
        report.column_of("field_id").alias("target_column"),
        J.as_text(col("cell.value")).alias("text"),
    )


def _with_outcome(cells: DataFrame, parsed_column: str, is_blank: Column) -> DataFrame:
    outcome = (
        when(isnotnull(parsed_column), "parsed")
        .when(is_blank, "blank")
        .otherwise("invalid")
    )
    return cells.withColumn("outcome", outcome).drop("text")


def clean_request_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each policy limit cell into an amount and label it 'parsed', 'blank' or 'invalid'."""
    cells = _explode_cells(Report.read(spark, data_dir), POLICY_LIMITS)
    text = col("text")
    return _with_outcome(
        cells.withColumn("amount", money(text)), "amount", is_blank_money(text)
    )


def clean_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp and date cell as ``timestamp_ntz`` and label it 'parsed', 'blank' or 'invalid'."""
    cells = _explode_cells(Report.read(spark, data_dir), TIME_COLUMNS + DATE_COLUMNS)
    text = col("text")
    parsed_at = col("parsed_at")
    midnight = parsed_at.cast("date").cast("timestamp_ntz")
    cleaned = cells.withColumn("parsed_at", wall_clock(text)).withColumn(
        "parsed_at",
        when(col("target_column").isin(DATE_COLUMNS), midnight).otherwise(parsed_at),
    )
    return _with_outcome(cleaned, "parsed_at", is_blank_time(text))
