"""Client record linkage across demands and verification requests.

Every client name in a record is a *mention*. Each mention generates match keys that combine a name variant with
a context. Fuzzier variants require a narrower context:

    name variant                        context
    any                                 the same account and client ID
    the same words, in any order        the same claim, or the same firm
    with a typo in one word             the same claim, or the same firm, carrier and state
    with an initial as the given name   the same claim, or the same firm, carrier and state

Mentions that share a key are linked without pairwise comparison, and each connected component is one client.
Ambiguous keys are ignored: those whose mentions have conflicting client IDs within a firm, and those where an
initial matches two different full names.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from docketry.frames import union_all
from docketry.functions.text import claim_key, composite_key, name_key, trim, words
from docketry.operators.components import with_component
from docketry.operators.fuzzy import delete_char_at
from docketry.operators.joins import join_lookup, with_group_aggregates
from docketry.plans.marts import get_current_cases
from docketry.schemas import CASES, REQUESTS
from docketry.sources.tables import read_tables
from docketry.storage import materialize

# In shorter words, a one-letter difference is more often a different name ('Jan', 'Jon') than a typo.
MIN_TYPO_LENGTH = 5

# Maps accented Latin letters to the ASCII letters commonly typed in their place.
_UNACCENTED = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.islower()
}


def _tokenize_name(name_col: str) -> Column:
    """Split a name into normalized words, given name first: "O'Hara, Zoë" becomes [zoe, ohara]."""
    reordered_name = regexp_replace(lower(name_col), "(?s)^([^,]*),(.*)$", "$2 $1")
    return words(
        translate(
            reordered_name, "".join(_UNACCENTED) + "'’", "".join(_UNACCENTED.values())
        )
    )


def extract_client_mentions(cases_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return one row per client name in a current demand or a request, with its words and match contexts."""
    demand_mentions_df = get_current_cases(cases_df, ["client_name"]).selectExpr(
        "'demand' AS record_type",
        "document_id AS record_id",
        "0 AS position",
        "client_name",
        "customer_id",
        "client_id",
        "claim_number",
        "sending_firm AS firm",
        "recipient_carrier AS carrier",
        "loss_state AS state",
    )
    request_mentions_df = requests_df.selectExpr(
        "'request' AS record_type",
        "CAST(request_id AS string) AS record_id",
        "posexplode(split(client_names, ';')) AS (position, client_name)",
        "reporting_claim_number AS claim_number",
        "firm_name AS firm",
        "reporting_carrier AS carrier",
        "accident_state AS state",
    )
    mentions_df = union_all([demand_mentions_df, request_mentions_df]).filter(
        col("client_name").rlike(r"[\p{L}\p{N}]")
    )
    return mentions_df.select(
        "record_type",
        "record_id",
        (col("position") + 1).alias("name_no"),
        trim("client_name").alias("client_name"),
        concat_ws(":", "record_type", "record_id", col("position") + 1).alias(
            "mention"
        ),
        _tokenize_name("client_name").alias("words"),
        "client_id",
        composite_key("customer_id", "client_id").alias("account"),
        claim_key("claim_number").alias("claim"),
        composite_key(name_key("firm")).alias("firm"),
        composite_key(name_key("firm"), name_key("carrier"), name_key("state")).alias(
            "parties"
        ),
    )


def _build_exact_match_keys(mentions_df: DataFrame) -> DataFrame:
    normalized_name = array_join(sort_array("words"), " ")
    # The claim rule ignores client IDs because two firms can handle one claim, each with its own ID for the client.
    keys_df = mentions_df.withColumn("name", normalized_name).selectExpr(
        "mention",
        "stack(3, 'account', account, '', client_id, 'claim', claim, name, NULL, 'firm', firm, name, client_id)"
        " AS (rule, context, name, client_id)",
    )
    return keys_df.filter(isnotnull("context")).select(
        "mention",
        xxhash64("rule", "context").alias("context"),
        xxhash64("name").alias("form"),
        "client_id",
    )


def _find_mismatched_words(mentions_df: DataFrame) -> DataFrame:
    """Find words that differ between mentions whose context and remaining words match.

    Only these can be typos or initials, so there is no need to generate variants for any other word.
    """
    word_hash_sum = aggregate(
        "words", lit(0).cast("bigint"), lambda acc, word: acc + F.hash(word)
    )
    words_df = (
        mentions_df.filter(size("words") > 1)
        .select(
            "mention",
            "client_id",
            "claim",
            "parties",
            word_hash_sum.alias("all_words"),
            "words",
        )
        .select("*", posexplode("words").alias("place", "word"))
        .select("*", posexplode(array("claim", "parties")).alias("rule", "context"))
        .filter(isnotnull("context"))
        .withColumn(
            "context", xxhash64("rule", "context", col("all_words") - F.hash("word"))
        )
        .select("mention", "client_id", "context", "place", "word")
    )
    mismatched_contexts_df = (
        words_df.groupBy("context")
        .agg((F.min("word") < F.max("word")).alias("differs"))
        .filter("differs")
    )
    return join_lookup(
        words_df, materialize(mismatched_contexts_df), ["context"], "left_semi"
    )


def _build_fuzzy_match_keys(mentions_df: DataFrame) -> DataFrame:
    """Build single-deletion and first-initial keys for mismatched words. Initial keys carry the full ``given_name``."""
    word = col("word")
    past_end = length(word) + 1
    positions = sequence(
        when(past_end > MIN_TYPO_LENGTH, 1).otherwise(past_end), past_end
    )
    variant_hashes = transform(
        positions, lambda position: xxhash64(delete_char_at(word, position))
    )
    initial_hash = when(
        col("place") == 0, xxhash64(lit("initial"), substring(word, 1, 1))
    )
    keys_df = _find_mismatched_words(mentions_df).withColumn(
        "form", explode(array_compact(array_append(variant_hashes, initial_hash)))
    )
    given_name = when((col("form") == initial_hash) & (length(word) > 1), word)
    return keys_df.select(
        "mention", "context", "form", "client_id", given_name.alias("given_name")
    )


def link_clients(cases_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each mention with its ``client_key`` (the client's minimum mention ID) and per-client mention counts."""

    def is_consistent(column: str) -> Column:
        return F.min(column).eqNullSafe(F.max(column))

    mentions_df = materialize(extract_client_mentions(cases_df, requests_df))
    keys_df = materialize(
        union_all(
            [_build_exact_match_keys(mentions_df), _build_fuzzy_match_keys(mentions_df)]
        )
    )
    key_cols = ["context", "form"]
    is_link = (
        (count("*") > 1) & is_consistent("client_id") & is_consistent("given_name")
    )
    hubs_df = (
        keys_df.groupBy(*key_cols)
        .agg(F.min("mention").alias("hub"), is_link.alias("is_link"))
        .filter("is_link")
    )
    edges_df = join_lookup(keys_df, hubs_df, key_cols, "inner").select("mention", "hub")

    clients_df = with_component(mentions_df, "mention", edges_df, "client_key").select(
        "record_type", "record_id", "name_no", "client_name", "client_key"
    )
    return with_group_aggregates(
        clients_df,
        ["client_key"],
        demand_mentions=count_if(col("record_type") == "demand"),
        request_mentions=count_if(col("record_type") == "request"),
    )


def client_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client name in demands and requests a ``client_key`` shared by all of that person's name variants."""
    return link_clients(*read_tables(spark, data_dir, CASES, REQUESTS))
