"""Upsert changes into a table and compute the diff between two table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from docketry.operators.joins import join_lookup
from docketry.operators.latest import get_latest_per_key
from docketry.operators.quality import any_null, matching_condition_names
from docketry.storage import materialize


def deduplicate_incoming(
    incoming_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, dropping rows with a null in any key column.

    The result is materialized so that Spark knows its size: for a small batch, the keys are broadcast and
    the target table is merged without a shuffle.
    """
    return materialize(
        get_latest_per_key(incoming_df.filter(~any_null(keys)), keys, order_by)
    )


def upsert(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming_df``, which must be unique by key, replacing all target rows with a matching key.

    ``merge_action`` records whether a row was 'inserted', 'updated' or 'kept'.
    """
    incoming_keys = incoming_df.select(*keys)
    unchanged_df = join_lookup(target_df, incoming_keys, keys, "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    matched_keys = join_lookup(
        target_df.select(*keys), incoming_keys, keys, "left_semi"
    ).distinct()
    upserts_df = incoming_df.join(
        matched_keys.withColumn("merge_action", lit("updated")), list(keys), "left"
    )
    return unchanged_df.unionByName(
        upserts_df.fillna({"merge_action": "inserted"}).select(*unchanged_df.columns)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes from ``old_df`` to ``new_df``. Both must be unique by key.

    The result contains the key, ``change_type``, the sorted ``changed_columns`` for updates, and both rows as
    the structs ``old`` and ``new``.
    """
    columns = sorted(set(new_df.columns) - {key})
    before, after = col("old"), col("new")
    joined_df = old_df.select(key, struct(*columns).alias("old")).join(
        new_df.select(key, struct(*columns).alias("new")), key, "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    change_conditions = {
        column: in_both & ~before[column].eqNullSafe(after[column])
        for column in columns
    }
    return joined_df.filter(~before.eqNullSafe(after)).select(
        key,
        when(in_both, "update")
        .when(before.isNull(), "insert")
        .otherwise("delete")
        .alias("change_type"),
        matching_condition_names(change_conditions).alias("changed_columns"),
        "old",
        "new",
    )
