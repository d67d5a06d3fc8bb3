"""Per-key deduplication and top-k selection. Map-side aggregation shuffles one row per task, even for a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def desc_sort_key(column: str) -> Column:
    """Build an ascending sort key that orders a 32-bit integer ``column`` from high to low, nulls first."""
    return -col(column).cast("bigint")


def min_row(
    columns: Sequence[str], rank: Column | None = None, where: Column | None = None
) -> Column:
    """Build an aggregate returning the minimum row as a struct, ordered by ``rank`` and then ``columns``, nulls first."""
    row_struct = struct(*([] if rank is None else [rank.alias("_rank")]), *columns)
    return F.min(row_struct if where is None else when(where, row_struct))


def get_min_per_key(
    df: DataFrame, keys: Sequence[str], rank: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Return the ``min_row`` for each key, plus any additional aggregates over all of that key's rows."""
    value_cols = [column for column in df.columns if column not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    min_rows_df = df.groupBy(*keys).agg(
        min_row(value_cols, rank).alias("_row"), *agg_exprs
    )
    return min_rows_df.select(*_get_unpacked_columns(df, keys), *aggregates)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_row")
    )
    return latest_df.select(*_get_unpacked_columns(df, keys))


def _get_unpacked_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column if column in keys else f"_row.{column}" for column in df.columns]


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``k`` rows for each key, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)
