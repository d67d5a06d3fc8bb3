"""Parsing outcomes for exported lines. Every flatten function keeps all lines and tags each with one ``outcome``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

UNREADABLE = "unreadable"
SKIPPED = "skipped"
REJECTED = "rejected"
BUILT = "built"
OUTCOMES = (UNREADABLE, SKIPPED, REJECTED, BUILT)


def with_outcome(
    parsed_df: DataFrame, fault: Column | None = None, wanted: Column | None = None
) -> DataFrame:
    """Replace the ``parsed`` column with ``outcome`` and, for unreadable or rejected items, ``reject_reason``.

    ``fault`` is the reject reason, or null for a valid item. Valid items not matching ``wanted`` are marked skipped.
    """
    fault = lit(None) if fault is None else fault
    wanted = lit(True) if wanted is None else wanted
    reason = col("reject_reason")
    outcome = (
        when(isnull("parsed"), UNREADABLE)
        .when(reason.isNotNull(), REJECTED)
        .when(wanted, BUILT)
    ).otherwise(SKIPPED)
    return (
        parsed_df.withColumn(
            "reject_reason", when(isnull("parsed"), UNREADABLE).otherwise(fault)
        )
        .withColumn("outcome", outcome)
        .drop("parsed")
    )


def built(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome") == BUILT)


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are unreadable or rejected."""
    return lines.filter(isnotnull("reject_reason"))
