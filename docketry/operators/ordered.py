"""Skew-tolerant running sums, lags and exact quantiles per group.

A standard window sorts an entire group in one task. These operators first range-partition the rows into blocks
of similar size, so that a large group spans many blocks. Windows run within each block, and a small table
carries each group's state from one block to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from docketry.operators.joins import LARGEST_GROUPS, join_lookup
from docketry.storage import materialize

SMALL_GROUP_ROWS = 1_000

_BLOCK = "_block"


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class WindowMeasure(Protocol):
    """A window calculation over an ordered group that can be computed block by block."""

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        """Return the partial aggregate of a group's rows in one block, where ``sort_key`` defines the row order."""

    def carried(self, partial_col: str, block_window: WindowSpec) -> Column:
        """Return the state a block needs from the group's other blocks, computed from their partial aggregates."""

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        """Return a row's value from its in-block window and ``carry_col``, which is null if no state is carried."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null column within a group, including the current row."""

    column: str

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.column)

    def carried(self, partial_col: str, block_window: WindowSpec) -> Column:
        return F.sum(partial_col).over(_preceding_rows(block_window))

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        cumulative_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(self.column).over(cumulative_window) + coalesce(carry_col, lit(0))


@dataclass(frozen=True)
class GroupTotal:
    """The sum of a non-null column over the whole group."""

    column: str

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.column)

    def carried(self, partial_col: str, block_window: WindowSpec) -> Column:
        return F.sum(partial_col).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        return coalesce(carry_col, self.carried(self.column, row_window))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value of a column in the group's preceding rows, used for lags and as-of joins."""

    column: str

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        last_by = min_by if descending else max_by
        return last_by(self.column, when(isnotnull(self.column), sort_key))

    def carried(self, partial_col: str, block_window: WindowSpec) -> Column:
        return last(partial_col, ignorenulls=True).over(_preceding_rows(block_window))

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        return coalesce(self.carried(self.column, row_window), carry_col)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must uniquely identify rows within a group. Range partitioning samples ``df`` before shuffling it,
    so materialize the input if it is expensive to compute.
    """
    sort_exprs = [desc(column) if descending else asc(column) for column in order_by]
    blocks_df = materialize(
        df.repartitionByRange(*keys, *sort_exprs).withColumn(
            _BLOCK, spark_partition_id()
        )
    )

    # Only a block's first and last groups can span other blocks, so both broadcasts contain at most two rows
    # per shuffle partition, regardless of data size.
    group_key = struct(*keys)
    boundary_keys = (
        blocks_df.groupBy(_BLOCK)
        .agg(array(F.min(group_key), F.max(group_key)).alias("ends"))
        .select(inline("ends"))
    )
    carry_measures = {f"_carry_{name}": measure for name, measure in measures.items()}
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_df = (
        join_lookup(blocks_df, broadcast(boundary_keys), keys, "left_semi")
        .groupBy(*keys, _BLOCK)
        .agg(
            *(
                measure.of_block(struct(*order_by), descending).alias(carry_col)
                for carry_col, measure in carry_measures.items()
            )
        )
        .withColumns(
            {
                carry_col: measure.carried(carry_col, block_window)
                for carry_col, measure in carry_measures.items()
            }
        )
    )

    # Each block was written as one file. Use one task per block; hash partitioning could assign several to one task.
    num_partitions = max(
        len(blocks_df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    row_window = Window.partitionBy(*keys, _BLOCK).orderBy(*sort_exprs)
    return join_lookup(
        blocks_df.repartitionById(num_partitions, _BLOCK),
        broadcast(carry_df),
        [*keys, _BLOCK],
    ).select(
        *df.columns,
        *(
            measure.of_row(f"_carry_{name}", row_window).alias(name)
            for name, measure in measures.items()
        ),
    )


def reduce_and_scan(
    df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Compute ``scan_in_order`` over ``reduce_fn(df)``, where ``reduce_fn`` aggregates within each group of ``keys``.

    Small groups need a single shuffle for both steps. The top ``LARGEST_GROUPS`` groups with more than
    ``SMALL_GROUP_ROWS`` rows are aggregated before the shuffle and scanned in blocks. ``df`` is read once to count
    group sizes and once for each path, so materialize the input if it is expensive to compute.
    """
    # Hash the keys to keep the aggregation narrow. A collision only sends a small group down the large-group path.
    group_hash = xxhash64(*keys)
    group_sizes = (
        df.groupBy(group_hash.alias("_group"))
        .count()
        .filter(col("count") > SMALL_GROUP_ROWS)
    )
    largest_groups = broadcast(
        materialize(group_sizes.orderBy(desc("count"), "_group").limit(LARGEST_GROUPS))
    )
    large_groups_df, small_groups_df = (
        df.join(largest_groups, group_hash == col("_group"), how)
        for how in ("left_semi", "left_anti")
    )

    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    reduced_df = reduce_fn(small_groups_df.repartition(*keys)).withColumn(
        "_carry", lit(None)
    )
    scanned_df = reduced_df.withColumns(
        {
            name: measure.of_row("_carry", group_window)
            for name, measure in measures.items()
        }
    )
    return scanned_df.drop("_carry").unionByName(
        scan_in_order(reduce_fn(large_groups_df), keys, order_by, **measures)
    )


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, **aggregates: Column
) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per group, for aggregation with ``quantile``.

    Null values count toward ``frequency`` but are not ranked: their ``known`` count is 0.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    counts_df = (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency"), count("value").alias("known"), *agg_exprs)
    )
    return scan_in_order(
        counts_df,
        keys,
        ["value"],
        _through=RunningSum("known"),
        _of=GroupTotal("known"),
    )


def quantile(probability: Fraction) -> Column:
    """Aggregate ``build_histogram`` output to the value at rank ceil(probability * n) of a group's n values."""
    rank_reached = (
        col("_through") * probability.denominator >= col("_of") * probability.numerator
    )
    return F.min(when(rank_reached, col("value")))
