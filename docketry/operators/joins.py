"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from docketry.storage import materialize

LARGEST_GROUPS = 1_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle. An
    input that was just aggregated by the join key does not, because Spark reuses its partitioning. Null-safe
    equality hashes differently, which restores the shuffle and enables the split. A side that is small enough
    at runtime is still broadcast.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, joining on all columns of ``keys_df``."""
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_anti")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one partition, as a window would.

    Aggregates for the top ``LARGEST_GROUPS`` groups by size are broadcast, so their rows are not shuffled. No other
    group can hold more than ``1 / LARGEST_GROUPS`` of the rows.
    """
    df = materialize(df)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = materialize(
        df.groupBy(*keys).agg(count("*").alias("_size"), *agg_exprs)
    )
    largest_groups_df = broadcast(
        aggregated_df.orderBy(desc("_size"), *keys).limit(LARGEST_GROUPS)
    )
    remaining_df = join_lookup(df, largest_groups_df, keys, "left_anti")
    return (
        join_lookup(df, largest_groups_df, keys, "inner")
        .unionByName(join_lookup(remaining_df, aggregated_df, keys))
        .drop("_size")
    )
