"""Prevent Catalyst from re-evaluating an expensive expression at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Producing the
    columns through a generator prevents this.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Conditionals and lambdas lack subexpression elimination."""
    return transform(array(value), func)[0]
