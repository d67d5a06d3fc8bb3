"""Entity resolution: group demands by accident, group accounts by firm and match firm name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
)

from docketry.functions.text import claim_key, empty_to_null, name_key
from docketry.operators.components import build_edges_by_key, with_component
from docketry.operators.fuzzy import find_nearest_keys
from docketry.operators.joins import join_lookup, with_group_aggregates
from docketry.plans.marts import get_current_cases
from docketry.schemas import CASES, REQUESTS
from docketry.sources.tables import read_table, read_tables
from docketry.storage import materialize


def find_matter_families(cases: DataFrame) -> DataFrame:
    """Group demands into families using connected components.

    Nodes are matters, so a matter with many demands is a single node. Only claims spanning multiple nodes add edges.
    """
    matter_node = concat(lit("matter "), empty_to_null("matter_id"))
    demands = materialize(
        get_current_cases(cases, ["matter_id"]).select(
            "document_id",
            "sending_firm",
            coalesce(matter_node, concat(lit("document "), "document_id")).alias(
                "node"
            ),
            claim_key("claim_number").alias("claim"),
        )
    )
    edges = build_edges_by_key(demands.filter(isnotnull("claim")), ["claim"], "node")
    members = with_group_aggregates(
        with_component(demands, "node", edges, "family").drop("node", "claim"),
        ["family"],
        family_id=F.min("document_id"),
        family_size=count("*"),
        firm_count=count_distinct("sending_firm"),
    )
    return members.select("document_id", "family_id", "family_size", "firm_count")


def matter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each demand a family id, one per accident. Demands are linked transitively by shared matter or claim."""
    return find_matter_families(read_table(spark, data_dir, CASES))


def resolve_account_identities(cases: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking those that share a name key in any case version."""
    name_variants = (
        cases.filter(isnotnull("customer_id"))
        .select("customer_id", "sending_firm")
        .distinct()
    )
    names = materialize(
        name_variants.select(
            "customer_id", empty_to_null(name_key("sending_firm")).alias("name")
        )
    )
    edges = build_edges_by_key(names.filter(isnotnull("name")), ["name"], "customer_id")
    members = with_component(names, "customer_id", edges, "identity_id")
    totals = members.groupBy("identity_id").agg(
        count_distinct("customer_id").alias("account_count"),
        count_distinct("name").alias("name_count"),
    )
    return join_lookup(
        members.select("customer_id", "identity_id").distinct(), totals, ["identity_id"]
    )


def firm_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts linked transitively by shared names to one identity per firm, for consolidated invoicing."""
    return resolve_account_identities(read_table(spark, data_dir, CASES))


def _count_by_name_key(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-empty name key, pre-aggregating so that each distinct name is normalized only once."""
    key_counts = (
        df.groupBy(column)
        .count()
        .groupBy(name_key(column).alias("key"))
        .agg(F.sum("count").alias("rows"))
    )
    return materialize(key_counts).filter(col("key") != "")


def match_names(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Match each distinct firm name key in ``requests`` to the nearest one in ``cases`` by edit distance."""
    request_names = _count_by_name_key(requests, "firm_name")
    nearest = find_nearest_keys(
        request_names.select("key"),
        _count_by_name_key(cases, "sending_firm").select("key"),
    )
    return request_names.join(nearest, col("key") == col("probe"), "left").selectExpr(
        "key AS request_firm_key",
        "rows AS request_count",
        "candidate AS matched_firm_key",
        "distance AS edit_distance",
        "coalesce(ties, 0) AS tied_candidates",
    )


def firm_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match manually entered request firm names to the nearest known firm, within an edit distance of 2."""
    return match_names(*read_tables(spark, data_dir, REQUESTS, CASES))
