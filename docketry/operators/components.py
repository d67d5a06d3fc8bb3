"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in the longest path, the edge count never grows, and a node's neighbours are always
aggregated rather than collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from docketry.operators.joins import join_lookup
from docketry.storage import iterate_until


def build_edges_by_key(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Connect nodes that share a key by linking each to the key's minimum node, avoiding pairwise edges."""
    hubs_df = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("_hub"), F.max(node_col).alias("_last"))
        .filter("_hub < _last")
    )
    return join_lookup(df, hubs_df, keys, "inner").select(node_col, "_hub")


def with_component(
    df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's component ID: the minimum node in its connected component, which may be the node itself.

    ``edges_df`` has two columns, the endpoints of an undirected edge. Edges with a null endpoint are ignored.
    """
    roots_df = _build_star_forest(edges_df).toDF(node_col, output_col)
    return join_lookup(df, roots_df, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _build_star_forest(edges_df: DataFrame) -> DataFrame:
    """Return one (child, parent) edge from each non-root node to the minimum node in its component."""
    src_col, dst_col = edges_df.columns
    valid_edges_df = edges_df.filter(col(src_col) != col(dst_col))
    directed_edges_df = valid_edges_df.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    return iterate_until(
        directed_edges_df.distinct(),
        lambda df: _small_star(_large_star(df)).distinct(),
        until=_is_star_forest,
    )


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("child", "parent")
    return join_lookup(edges_df, grandparents_df, ["parent"]).select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each child's minimum parent, and attach its other parents to that node."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        join_lookup(edges_df, _get_min_parents(edges_df), ["child"])
        .select(new_child, "least")
        .toDF("child", "parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees_df.filter("is_child = 1 AND degree > 1").isEmpty()
