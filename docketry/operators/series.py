"""Time series helpers. A group has at most one row per day or month, so the date range bounds the window size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    counts_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill missing periods from each group's first period to its last, or to ``through`` if given.

    ``period_col`` is a date or integer column. All other non-key columns must be counts.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    range_end = coalesce(
        next_period - 1, col(period_col) if through is None else through
    )
    exploded_df = counts_df.withColumn("_last", range_end).withColumn(
        "_step", explode(sequence(period_col, "_last"))
    )
    is_original_row = col("_step") == col(period_col)
    measures = [
        column for column in counts_df.columns if column not in (*keys, period_col)
    ]
    return exploded_df.select(
        *keys,
        col("_step").alias(period_col),
        *(
            when(is_original_row, col(column)).otherwise(0).alias(column)
            for column in measures
        ),
    )


def cumulative_sum(
    amount: Column | str, keys: Sequence[str], period_col: Column | str
) -> Column:
    """Return the running total of ``amount`` per group, up to and including the current period."""
    return F.sum(amount).over(
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
