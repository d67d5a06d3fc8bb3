"""Conform DataFrames to a table schema and validate table constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from docketry.schemas import Table


class DataQualityError(Exception):
    """Raised when a data quality check fails. Retrying the job on the same input will not help."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder and cast columns to match the table schema, filling missing columns with null and dropping extras."""
    input_columns = set(df.columns)
    source_exprs = {
        column: f"`{column}`" if column in input_columns else "NULL"
        for column in table.columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        )
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_except(names, array(lit(None))).cast("array<string>")


def null_columns(columns: Sequence[str]) -> Column:
    """Return an array with the names of the given columns that are null in the row."""
    return matching_condition_names({column: isnull(column) for column in columns})


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns) or "false")


@dataclass(frozen=True)
class TableProfile:
    """Row and constraint violation counts for a stored table. Keys containing a null never count as duplicates."""

    table: Table
    rows: int
    null_violations: int
    repeated_keys: int

    def problems(self, expected_rows: int) -> list[str]:
        """Return the validation errors that block publishing, or an empty list if there are none."""
        checks = {
            f"{self.rows} rows stored, {expected_rows} expected": self.rows
            != expected_rows,
            f"{self.null_violations} rows lack a required value": self.null_violations,
            f"{self.repeated_keys} keys are repeated": self.repeated_keys,
        }
        return [
            f"{self.table.name}: {message}"
            for message, failed in checks.items()
            if failed
        ]


def inspect(df: DataFrame, table: Table) -> TableProfile:
    """Count rows and constraint violations in one pass over the constrained columns."""
    key_counts = df.groupBy(*table.key).agg(
        F.count("*").alias("held"),
        count_if(any_null(table.required)).alias("incomplete"),
    )
    is_duplicate = (col("held") > 1) & ~any_null(table.key) if table.key else lit(False)
    counts = key_counts.agg(
        F.sum("held"), F.sum("incomplete"), count_if(is_duplicate)
    ).first()
    return TableProfile(table, *(count or 0 for count in counts))
