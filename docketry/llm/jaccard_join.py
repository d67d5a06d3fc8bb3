"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. The representatives' parity sketches are split into blocks (see ``parity_sketch``). A set that shares too few
   blocks with the rest of the corpus cannot have a match, which prunes most documents.
3. The remaining sets are joined on their rarest blocks (prefix filtering), and each is compared with the block's
   most typical set, its *pivot*. Candidate pairs are filtered by the Hamming distance of their sketches and verified
   against their shingles.
4. If a block's sets still span multiple connected components, their sketches are split into single bits and joined
   again.

A pair is compared only if its two documents are not yet connected. A cluster of near-duplicates therefore costs
about one comparison per member, without missing any edge that would merge two components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    least,
    max_by,
    row_number,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from docketry.functions.reuse import with_columns_no_pushdown
from docketry.llm.corpus import (
    Checkpointer,
    broadcast_if_small,
    select_id_and_text,
    read_corpus,
    scratch_tables,
    checkpoint_table,
    semi_join_ids,
    anti_join_ids,
)
from docketry.llm.packs import (
    PACK_SCHEMA,
    Bucket,
    to_record_batch,
    map_buckets,
    pack_by_bucket,
)
from docketry.llm.parity_sketch import (
    BLOCK_DTYPE,
    JaccardThreshold,
    block_keys,
    fold_sketches,
    hamming_distance,
)
from docketry.llm.words import RaggedArray, TextBatch, chunk_batches, splitmix64
from docketry.operators.components import with_component
from docketry.operators.joins import join_lookup

SHINGLES_PER_BUCKET = 1_000_000
# At or below this many remaining comparisons per key and member, another pivot round costs more than it saves.
CHEAP_COMPARISONS = 16

_SHARED_BLOCK_SCHEMA = "key long, doc_id long, sketch short, need int"
_SKETCH_SCHEMA = "doc_id long, size long, bits array<long>, shingles array<long>"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and at least 75% Jaccard similarity."""
    return jaccard_join(read_corpus(spark, data_dir)).documents


@dataclass(frozen=True)
class JaccardJoinResult:
    """Component assignments and verified edges from a Jaccard self-join.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` and the ``representative_id`` shared by documents
    with identical shingle sets. ``links`` has the edges between representatives that connect each component:
    ``doc_id``, the smaller ``other_id``, and the intersection and union sizes ``n_common`` and ``n_union``.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, *, width: int = 5, min_percent: int = 75
) -> JaccardJoinResult:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``width`` words forms one shingle.
    Null or blank text has no shingles and never matches. A component is identified by its smallest id. Each input
    row with a non-null id produces one output row, including duplicates; an id that occurs with multiple texts gets
    the edges of all of them.
    """
    sketcher = _Sketcher(width, JaccardThreshold(min_percent))
    docs = select_id_and_text(docs)
    with scratch_tables() as checkpoint:
        digests = checkpoint(
            docs.mapInArrow(
                sketcher.digests, "doc_id long, n_shingles long, xor long, sum long"
            )
        )
        members = checkpoint(_with_representative(digests))
        is_duplicate = col("doc_id") != col("representative_id")
        duplicates = checkpoint(
            members.groupBy("doc_id")
            .agg(every(is_duplicate).alias("is_copy"))
            .where("is_copy")
        )
        total_shingles = (
            members.where(~is_duplicate).agg(F.sum("n_shingles")).first()[0] or 0
        )

        candidates = _block_candidates(
            _find_shared_blocks(
                anti_join_ids(docs, duplicates), total_shingles, sketcher
            ),
            checkpoint,
        )
        candidate_ids = checkpoint(
            candidates.select(
                explode(array("doc_id", "other_id")).alias("doc_id")
            ).distinct()
        )
        sketches = checkpoint(
            semi_join_ids(docs, candidate_ids).mapInArrow(
                sketcher.sketched, _SKETCH_SCHEMA
            )
        )
        verify = partial(_verify_pairs, sets=sketches, threshold=sketcher.threshold)
        edges = checkpoint(verify(candidates))

        unresolved = sketches.join(
            broadcast_if_small(_find_unresolved_sets(candidates, edges, checkpoint)),
            "doc_id",
        )
        edges = checkpoint_table(
            _link_similar_members(
                checkpoint(_bit_candidates(unresolved, sketcher.threshold)),
                edges,
                verify,
                checkpoint,
            )
        )
        clustered = with_component(
            members,
            "representative_id",
            edges.select("doc_id", "other_id"),
            "component_id",
        )
        return JaccardJoinResult(
            checkpoint_table(
                clustered.select(
                    "doc_id", "n_shingles", "component_id", "representative_id"
                )
            ),
            edges,
        )


@dataclass(frozen=True)
class _Sketcher:
    """The three ``mapInArrow`` passes over the text. Rehashing is cheaper than materializing all shingles."""

    width: int
    threshold: JaccardThreshold

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        for chunk in chunk_batches(batches):
            yield chunk["doc_id"].to_numpy(), TextBatch(chunk["text"]).words().shingles(
                self.width
            ).distinct()

    def digests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._sets(batches):
            hash_xor, hash_sum = (
                sets.reduce(ufunc).view(np.int64) for ufunc in (np.bitwise_xor, np.add)
            )
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": sets.sizes,
                    "xor": hash_xor,
                    "sum": hash_sum,
                }
            )

    def blocks(
        self, num_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Bucket each key's first block in a chunk by key. Duplicates are already marked shared, so any bucket works."""
        for ids, sets in self._sets(batches):
            blocks = block_keys(sets, ids, self.threshold)
            key_codes = pd.factorize(blocks["key"])[0]
            blocks["shared"] = np.bincount(key_codes)[key_codes] > 1
            is_first = np.diff(np.maximum.accumulate(key_codes), prepend=-1) > 0
            bucket_hashes = splitmix64(
                np.where(is_first, blocks["key"], blocks["doc_id"])
            )
            yield pack_by_bucket(blocks, bucket_hashes % np.uint64(num_buckets))

    def sketched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._sets(batches):
            bits = fold_sketches(sets).to_arrow()
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "size": sets.sizes,
                    "bits": bits,
                    "shingles": sets.to_arrow(),
                }
            )


def _with_representative(sets: DataFrame) -> DataFrame:
    digest_cols = ["n_shingles", "xor", "sum"]
    groups = (
        sets.where("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    return join_lookup(sets, groups.where("n > 1"), digest_cols).select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative_id")
    )


def _find_shared_blocks(
    docs: DataFrame, total_shingles: int, sketcher: _Sketcher
) -> DataFrame:
    """Return one row for each block of a set that also occurs in another set."""
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_shingles // SHINGLES_PER_BUCKET,
    )
    # Bucket assignment depends on which documents share a chunk. Sort to keep it deterministic across task retries.
    packs = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(sketcher.blocks, num_buckets), PACK_SCHEMA
    )
    return map_buckets(packs, num_buckets, _filter_shared_blocks, _SHARED_BLOCK_SCHEMA)


def _filter_shared_blocks(bucket: Bucket) -> Iterator[pa.RecordBatch]:
    blocks = np.concatenate(list(bucket.stream(BLOCK_DTYPE)))
    is_shared = blocks["shared"] | pd.Index(blocks["key"].copy()).duplicated(keep=False)
    yield to_record_batch(blocks[is_shared]).drop_columns("shared")


def _rank_by_rarity(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add each key's ``count`` and ``aggregates``, and its ``rank`` within the sketch by ascending frequency."""
    agg_exprs = [
        aggregate.alias(name)
        for name, aggregate in {"count": count("*"), **aggregates}.items()
    ]
    rank = row_number().over(
        Window.partitionBy("doc_id", "sketch").orderBy("count", "key")
    )
    return join_lookup(
        df, df.groupBy("key").agg(*agg_exprs), ["key"], "inner"
    ).withColumn("rank", rank)


def _block_candidates(shared_blocks: DataFrame, checkpoint: Checkpointer) -> DataFrame:
    """Return candidate pairs as ``key``, ``doc_id`` and ``other_id``, the key's pivot.

    Any two similar sets have at least one key in common. By prefix filtering, a set that must share ``need`` of its
    ``n`` blocks with a match shares one of its ``n - need + 1`` rarest. Keys with identical members are deduplicated.
    """
    sketch_window = Window.partitionBy("doc_id", "sketch")
    with_prefix_length = shared_blocks.withColumn(
        "wanted", count("*").over(sketch_window) - F.min("need").over(sketch_window) + 1
    )
    ranked = _rank_by_rarity(
        checkpoint(with_prefix_length.where("wanted > 0").drop("need"))
    )
    prefix_blocks = checkpoint(
        ranked.where("rank <= wanted AND count > 1").drop("rank", "count")
    )
    key_stats = prefix_blocks.groupBy("key").agg(
        max_by("doc_id", shiftleft("wanted", 32) + F.hash("doc_id")).alias("other_id"),
        count("*").alias("members"),
        bit_xor(xxhash64("doc_id", "sketch")).alias("digest"),
    )
    keys = checkpoint(
        key_stats.where("members > 1")
        .groupBy("other_id", "members", "digest")
        .agg(F.min("key").alias("key"))
    )
    candidates = prefix_blocks.join(
        broadcast_if_small(keys.select("key", "other_id")), "key"
    )
    return checkpoint(
        candidates.where("doc_id != other_id").select("key", "doc_id", "other_id")
    )


def _find_unresolved_sets(
    candidates: DataFrame, edges: DataFrame, checkpoint: Checkpointer
) -> DataFrame:
    """Return ``doc_id`` and ``component`` of sets that share a key with another component, ignoring the key's pivot."""
    members = checkpoint(
        with_component(
            candidates, "doc_id", edges.select("doc_id", "other_id"), "component"
        )
    )
    unresolved_keys = (
        members.groupBy("key")
        .agg(expr("min(component) != max(component) AS mixed"))
        .where("mixed")
    )
    return checkpoint(
        join_lookup(members, unresolved_keys, ["key"], "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _bit_candidates(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each bit that could be the rarest a set shares with a match, and that match's maximum size as ``reach``.

    Unlike a block, a bit shows which side a difference is on. A match that lacks all of a set's rarer bits has that
    many fewer shingles in common with it, which prunes the outliers around a large cluster of near-duplicates.
    """
    sketch_id = F.hash("shingles").alias("sketch")
    bits = sets.select("doc_id", "component", "size", "shingles", sketch_id).withColumn(
        "key", explode("shingles")
    )
    ranked = _rank_by_rarity(bits.drop("shingles"), smallest=F.min("size"))
    max_match_size = threshold.largest_total(col("size") - col("rank") + 1) - col(
        "size"
    )
    can_match = (
        (col("count") > 1)
        & (max_match_size >= col("smallest"))
        & (100 * max_match_size >= threshold.percent * col("size"))
    )
    return ranked.where(can_match).select(
        "key", "doc_id", "size", max_match_size.alias("reach"), "component"
    )


def _link_similar_members(
    members: DataFrame,
    edges: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    checkpoint: Checkpointer,
) -> DataFrame:
    """Extend ``edges`` so that all similar ``members`` of each key are connected.

    Each round compares a key's pivot (its most typical member) with the members of other components, then removes
    it from the key. Once few comparisons remain or a round fails to halve them, members outside each key's largest
    component are compared with the size-compatible members of its other components.
    """
    prev_comparisons = math.inf
    while True:
        unresolved_keys = checkpoint(_find_unresolved_keys(members))
        num_members, num_comparisons = unresolved_keys.agg(
            F.sum("members"), F.sum("comparisons")
        ).first()
        if not num_comparisons:
            return edges
        with_pivot = checkpoint(
            join_lookup(
                members,
                unresolved_keys.select("key", "main", "pivot"),
                ["key"],
                "inner",
            )
        )
        if (
            num_comparisons <= CHEAP_COMPARISONS * num_members
            or num_comparisons > prev_comparisons / 2
        ):
            return edges.union(verify(_cross_component_pairs(with_pivot)))
        pairs = with_pivot.where("component != pivot.component").selectExpr(
            "doc_id", "pivot.doc_id AS other_id"
        )
        edges = checkpoint(edges.union(verify(pairs)))
        remaining = with_pivot.where("doc_id != pivot.doc_id").drop(
            "component", "main", "pivot"
        )
        members = checkpoint(
            with_component(
                remaining, "doc_id", edges.select("doc_id", "other_id"), "component"
            )
        )
        prev_comparisons = num_comparisons


def _find_unresolved_keys(members: DataFrame) -> DataFrame:
    """Return keys spanning multiple components, with the largest as ``main``, the ``pivot`` and remaining comparisons."""
    pivot_priority = struct(col("reach") / col("size"), "doc_id", "component")
    component_stats = members.groupBy("key", "component").agg(
        count("*").alias("part"), F.max(pivot_priority).alias("pivot")
    )
    return (
        component_stats.groupBy("key")
        .agg(
            F.sum("part").alias("members"),
            (
                (F.sum("part") - F.max("part")).cast("double") * (F.sum("part") - 1)
            ).alias("comparisons"),
            F.max(struct("part", "component"))["component"].alias("main"),
            F.max("pivot").alias("pivot"),
        )
        .where("comparisons > 0")
    )


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair each key's members across components, joining on distinct sizes first to skip sets too large to match."""
    non_main_members = members.where("component != main").select(
        "key", struct("*").alias("other")
    )
    compatible_sizes = non_main_members.join(
        members.select("key", "size").distinct(), "key"
    ).where("size <= other.reach")
    pairs = members.join(compatible_sizes, ["key", "size"]).where("other.size <= reach")
    return pairs.where("component = main OR component < other.component").selectExpr(
        "doc_id", "other.doc_id other_id"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the ``doc_id``, ``other_id`` pairs that meet the threshold, joining shingles only for close sketches."""

    def join_both_sides(df: DataFrame, *columns: str) -> DataFrame:
        lookup_df = sets.select("doc_id", *columns)
        return df.join(lookup_df, "doc_id").join(
            lookup_df.toDF("other_id", *(f"other_{name}" for name in columns)),
            "other_id",
        )

    id_cols = ["doc_id", "other_id"]
    distance = hamming_distance(col("bits"), col("other_bits"))
    close_pairs = join_both_sides(
        pairs.select(greatest(*id_cols), least(*id_cols)).toDF(*id_cols).distinct(),
        "size",
        "bits",
    ).where(threshold.allows(distance, col("size") + col("other_size")))
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    with_overlap = with_columns_no_pushdown(
        join_both_sides(close_pairs.select(*id_cols), "size", "shingles"),
        n_common=overlap,
    )
    total_size = col("size") + col("other_size")
    return with_overlap.where(
        threshold.allows(total_size - 2 * col("n_common"), total_size)
    ).select(*id_cols, "n_common", (total_size - col("n_common")).alias("n_union"))
