"""Exact nearest-key search within an edit distance of two, without a cross join.

Both sides are expanded into signatures such that two keys within two edits always share one. Levenshtein
distance is then computed only for pairs that share a signature.

* Most keys use deletion variants: the strings left after deleting up to two characters. Only near-identical keys
  share a variant, so a common suffix ('lawgroup') does not create a hot join key.
* Very long keys would have too many variants, so they are joined on segments instead. Two edits leave at least
  one of a candidate's three segments intact and shift it by at most two positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    flatten,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    xxhash64,
)

from docketry.storage import materialize

MAX_EDIT_DISTANCE = 2
LONG_KEY_LENGTH = 96


def find_nearest_keys(probes_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Find the nearest candidate for each probe that has one within ``MAX_EDIT_DISTANCE``.

    Each input must be a single column of distinct keys and is read several times. Returns ``probe``, ``distance``,
    the minimum ``candidate`` at that distance and the number of candidates at that distance (``ties``).
    """
    probes_df = probes_df.toDF("probe")
    candidates_df = candidates_df.toDF("candidate")
    matches_df = probes_df.join(candidates_df, col("probe") == col("candidate"))
    # Search cost rises sharply with edit distance, so each pass covers only the probes that are still unmatched.
    for max_distance in range(1, MAX_EDIT_DISTANCE + 1):
        unmatched_df = probes_df.join(matches_df, "probe", "left_anti")
        matches_df = materialize(
            matches_df.unionByName(
                _find_pairs_within_distance(unmatched_df, candidates_df, max_distance)
            )
        )
    grouped_matches = matches_df.groupBy(
        "probe", levenshtein("probe", "candidate", MAX_EDIT_DISTANCE).alias("distance")
    )
    return grouped_matches.agg(
        F.min("candidate").alias("candidate"), count("*").alias("ties")
    )


def delete_char_at(text: Column | str, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. A position past the end leaves the text unchanged."""
    return overlay(text, lit(""), position, 1)


def _find_pairs_within_distance(
    probes_df: DataFrame, candidates_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return all probe-candidate pairs within ``max_distance`` edits (1 or 2)."""
    # Each key expands into hundreds of signatures, which Spark's size estimates miss. Repartition the keys
    # before exploding them, and hint a sort-merge join to prevent a broadcast.
    num_partitions = int(
        probes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes_df = probes_df.repartition(num_partitions, "probe")
    candidates_df = candidates_df.repartition(num_partitions, "candidate")
    probe_signatures_df = _generate_deletion_variants(
        probes_df.filter(length("probe") <= LONG_KEY_LENGTH + max_distance),
        max_distance,
    ).unionByName(
        _generate_key_segments(
            probes_df.filter(length("probe") > LONG_KEY_LENGTH - max_distance),
            slack=max_distance,
        )
    )
    candidate_signatures_df = _generate_deletion_variants(
        candidates_df.filter(length("candidate") <= LONG_KEY_LENGTH), max_distance
    ).unionByName(
        _generate_key_segments(
            candidates_df.filter(length("candidate") > LONG_KEY_LENGTH), slack=0
        )
    )
    pairs_df = probe_signatures_df.hint("merge").join(
        candidate_signatures_df, "signature"
    )
    return (
        pairs_df.filter(levenshtein("probe", "candidate", max_distance) != -1)
        .select("probe", "candidate")
        .distinct()
    )


def _generate_deletion_variants(keys_df: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a signature for each variant of a key with up to ``max_deletions`` (1 or 2) characters deleted."""
    (key_col,) = keys_df.columns
    past_end = length(key_col) + 1

    def hash_single_deletions(text: Column | str, start: Column) -> Column:
        return transform(
            sequence(start, past_end),
            lambda position: xxhash64(delete_char_at(text, position)),
        )

    if max_deletions == 1:
        signatures = hash_single_deletions(key_col, lit(1))
    else:
        first_positions = sequence(lit(1), past_end)
        signatures = flatten(
            transform(
                first_positions,
                lambda position: hash_single_deletions(
                    delete_char_at(key_col, position), position
                ),
            )
        )
    return keys_df.select(
        key_col, explode(array_distinct(signatures)).alias("signature")
    )


def _generate_key_segments(keys_df: DataFrame, slack: int) -> DataFrame:
    """Generate signatures for each key's three segments, varying key length and segment offset by up to ``slack``."""
    (key_col,) = keys_df.columns
    deltas = sequence(lit(-slack), lit(slack))
    combinations_df = (
        keys_df.withColumn("third", explode(sequence(lit(0), lit(MAX_EDIT_DISTANCE))))
        .withColumn("growth", explode(deltas))
        .withColumn("shift", explode(deltas))
    )
    target_length = length(key_col) + col("growth")
    segment_length = floor(target_length / (MAX_EDIT_DISTANCE + 1)).cast("int")
    segment = substring(
        key_col, col("third") * segment_length + col("shift") + 1, segment_length
    )
    return combinations_df.select(
        key_col, xxhash64(target_length, "third", segment).alias("signature")
    )
