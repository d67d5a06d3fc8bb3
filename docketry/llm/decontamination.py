"""Detect benchmark contamination in documents using only DataFrame functions.

An item has leaked into a document that contains enough of its word shingles. A short item has a very low Jaccard
similarity with a long document containing it, so no single MinHash signature length suits all documents. As in LSH
Ensemble (Zhu et al., 2016), documents are partitioned by size, and each partition's upper size bound determines its
signature length. Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): the hash range is split into
bins and each bin keeps its minimum hash, so a long signature costs no more than a short one. Item signatures are
computed once per partition. Candidate pairs that match in enough bins are verified against their actual shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from docketry.functions.reuse import with_columns_no_pushdown
from docketry.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    read_corpus,
    scratch_tables,
    checkpoint_table,
    shingle_hashes,
    semi_join_ids,
)

# Upper bound of each size partition, in shingles. No string that Spark can hold exceeds the last bound.
SIZE_BOUNDS = tuple(4**power for power in range(4, 16))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-item pairs where the document contains at least half of the benchmark item's 5-word shingles."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 50,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``item_shingles``, ``n_contained`` and ``containment`` for each leak.

    Words are case-insensitive runs of letters, marks and digits, so punctuation does not hide a leak. Every
    reported pair is verified exactly. The false negative rate is at most twice ``miss_rate`` for a pair exactly at
    ``min_percent``, and much lower for pairs well above it.

    Text with fewer than ``width`` words forms one shingle, so such an item only matches a document consisting of
    exactly those words. Null text, text without words and rows with a null id never match. Rows with the same id
    are reported once, using their best match.
    """
    if not (0 < min_percent <= 100 and 0 < miss_rate < 1):
        raise ValueError(
            "min_percent must be above 0 and at most 100, and miss_rate between 0 and 1"
        )
    docs = select_id_and_text(docs)
    with scratch_tables() as checkpoint:
        tokenized = _tokenize(items.filter(isnotnull("item_id")), "item_id")
        items = checkpoint(
            tokenized.select(
                "item_id",
                _shingles(width).alias("shingles"),
                _sorted_shingle_hashes(width).alias("hashes"),
            )
        )
        min_shingles, max_shingles = items.agg(
            F.min(size("shingles")), F.max(size("shingles"))
        ).first()
        search = _SignatureSearch(
            min_percent, miss_rate, min_shingles or 1, max_shingles or 1
        )

        doc_hashes = with_columns_no_pushdown(
            _tokenize(docs, "doc_id"), hashes=_sorted_shingle_hashes(width)
        ).select("doc_id", "hashes")
        candidates = checkpoint(
            search.candidates(doc_hashes, checkpoint(search.index(items)))
        )
        candidate_docs = _tokenize(semi_join_ids(docs, candidates), "doc_id").select(
            "doc_id", _shingles(width).alias("found")
        )
        return checkpoint_table(
            _verify_candidates(
                candidates,
                candidate_docs,
                items.select("item_id", "shingles"),
                min_percent,
            )
        )


def _tokenize(df: DataFrame, id_col: str) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        with_columns_no_pushdown(df.select(id_col, "text"), words=words)
        .filter(size("words") > 0)
        .select(id_col, "words")
    )


def _shingles(width: int) -> Column:
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return array_distinct(
        transform(starts, lambda start: array_join(F.slice("words", start, width), " "))
    )


def _sorted_shingle_hashes(width: int) -> Column:
    """Return the shingle hashes in ascending order."""
    return sort_array(shingle_hashes(col("words"), width))


@dataclass(frozen=True)
class _SignatureSearch:
    """MinHash signature sizing and candidate generation for items with ``fewest`` to ``most`` shingles."""

    min_percent: int
    miss_rate: float
    fewest: int
    most: int

    @property
    def alone(self) -> float:
        """The per-shingle probability of no bin collision required to detect the smallest leak in at least one bin."""
        return 1 - self.miss_rate ** (
            1 / math.ceil(self.fewest * self.min_percent / 100)
        )

    def bin_bits(self, size_bound: int) -> int:
        """Return log2 of a partition's bin count, using P(no collision) = exp(-n / bins) for each of ``n`` shingles."""
        return max(
            1, math.ceil(math.log2((size_bound + self.most) / -math.log(self.alone)))
        )

    def index(self, items: DataFrame) -> DataFrame:
        """Build item signatures for every size partition, with the minimum number of matching bins for a leak."""
        min_overlap = ceil(size("shingles") * self.min_percent / 100)
        # Hoeffding's bound on how far the number of matching bins can fall below its expected value.
        max_deviation = sqrt(min_overlap * -math.log(self.miss_rate) / 2)
        min_matches = greatest(floor(min_overlap * self.alone - max_deviation), lit(1))
        bin_bits = explode(lit(sorted({self.bin_bits(bound) for bound in SIZE_BOUNDS})))
        return _minhash_signatures(
            items.select(
                "item_id",
                min_matches.alias("need"),
                "hashes",
                bin_bits.alias("bin_bits"),
            )
        )

    def candidates(self, docs: DataFrame, index: DataFrame) -> DataFrame:
        bin_bits = coalesce(
            *(
                when(size("hashes") <= bound, self.bin_bits(bound))
                for bound in SIZE_BOUNDS
            )
        )
        signatures = _minhash_signatures(docs.withColumn("bin_bits", bin_bits))
        return (
            signatures.join(broadcast_if_small(index), ["bin_bits", "minimum"])
            .groupBy("doc_id", "item_id")
            .agg((count("*") >= F.min("need")).alias("agrees"))
            .filter("agrees")
            .drop("agrees")
        )


def _minhash_signatures(df: DataFrame) -> DataFrame:
    """Return one row per non-empty bin with its ``minimum``: the first of the sorted ``hashes`` with that bit prefix."""
    exploded_df = df.select("*", posexplode("hashes").alias("place", "minimum"))
    is_first_in_bin = expr(
        "place = 0 OR shiftrightunsigned(minimum ^ get(hashes, place - 1), 64 - bin_bits) != 0"
    )
    return exploded_df.filter(is_first_in_bin).drop("hashes", "place")


def _verify_candidates(
    candidates: DataFrame, candidate_docs: DataFrame, items: DataFrame, min_percent: int
) -> DataFrame:
    overlap = size(array_intersect("found", "shingles")).cast("long")
    item_size = size("shingles").cast("long")
    match = struct(
        (overlap / item_size).alias("containment"),
        item_size.alias("size"),
        overlap.alias("contained"),
    )
    return (
        candidates.join(items, "item_id")
        .join(candidate_docs, "doc_id")
        .groupBy("doc_id", "item_id")
        .agg(F.max(match).alias("best"))
        .filter(col("best.contained") * 100 >= col("best.size") * min_percent)
        .selectExpr(
            "doc_id",
            "item_id",
            "best.size item_shingles",
            "best.contained n_contained",
            "best.containment",
        )
    )
