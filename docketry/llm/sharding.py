"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are sorted by text digest, which also randomises the corpus
order, and assigned byte offsets by a distributed running sum. A binary search finds the smallest capacity at which
greedy packing fits within the requested number of shards, and that packing determines the cut points.

The search does not collect every group boundary. It starts from a coarse index and queries Spark to refine it only
around the candidate cut points, so driver memory depends on the number of shards rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    lit,
    md5,
    octet_length,
    shiftright,
    struct,
    unhex,
)

from docketry.frames import from_records, union_all
from docketry.llm.corpus import (
    read_corpus,
    scratch_tables,
    checkpoint_table,
    text_or_empty,
)
from docketry.operators.ordered import RunningSum, scan_in_order

ROW_OVERHEAD_BYTES = 16
# Each refinement splits a byte range into 2**ZOOM_BITS buckets.
ZOOM_BITS = 9


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using 40 shards of nearly equal byte size."""
    docs = read_corpus(spark, data_dir)
    assigned = assign_shards(docs, 40, text_crc32=crc32(text_or_empty()))
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``, with input rows in ``document``."""
    assigned = assign_shards(docs, n_shards, document=struct("*")).select(
        "shard", "slot", "document"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_shards(docs: DataFrame, n_shards: int, **extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` and the ``extra_cols`` expressions for each input row.

    A row's size is the UTF-8 byte length of its text plus ``ROW_OVERHEAD_BYTES``. Null and empty texts form one group.
    Duplicate rows and rows with a null id get their own slots; slots start at 0 in each shard. A group that exceeds
    the capacity gets its own shard and does not inflate the others. Shards are empty only if there are too few groups.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    text = text_or_empty()
    sized_docs = docs.select(
        lit(0).alias("corpus"),
        unhex(md5(text)).alias("digest"),
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        lit(1).alias("one"),
        struct(
            lit(0), *(column.alias(name) for name, column in extra_cols.items())
        ).alias("carried"),
    )
    with scratch_tables() as materialize:
        running_sums = {"end": RunningSum("size"), "rank": RunningSum("one")}
        with_offsets = checkpoint_table(
            scan_in_order(
                materialize(sized_docs),
                ["corpus"],
                ["digest", "doc_id"],
                **running_sums,
            )
        )
        groups = with_offsets.groupBy("digest").agg(
            F.max("end").alias("end"), F.max("rank").alias("rank")
        )
        index = _BoundaryIndex(materialize(groups.drop("digest")))
        cuts = index.minimax_cuts(n_shards)

    # Bucket the range join by mean shard size. A shard gets one row per bucket it overlaps: at most three on average.
    bucket_size = cuts[-1] // n_shards + 1
    bounds = [
        {
            "stretch": bucket,
            "shard": shard,
            "after": start,
            "through": end,
            "earlier": index.rows_before[start],
        }
        for shard, (start, end) in enumerate(pairwise(cuts))
        for bucket in range(start // bucket_size, end // bucket_size + 1)
    ]
    bounds_df = from_records(
        docs.sparkSession,
        bounds,
        "stretch long, shard int, after long, through long, earlier long",
    )
    join_condition = expr(
        f"stretch = end div {bucket_size} AND end > after AND end <= through"
    )
    slot = (col("rank") - col("earlier") - 1).alias("slot")
    assigned = with_offsets.join(broadcast(bounds_df), join_condition)
    return assigned.select(
        "doc_id",
        "size",
        "shard",
        slot,
        *(col("carried")[name].alias(name) for name in extra_cols),
    )


class _BoundaryIndex:
    """A lazily refined index of group boundaries, as byte offsets, with the number of rows before each.

    Adjacent boundaries enclose either one group or an *unexplored* range of several. All groups in an unexplored
    range end in the same aligned bucket of ``2**bits`` bytes.
    """

    def __init__(self, groups: DataFrame) -> None:
        self._groups = groups
        total_bytes, n_rows = groups.agg(F.max("end"), F.max("rank")).fillna(0).first()
        self.rows_before = {0: 0, total_bytes: n_rows}
        self._known = sorted(self.rows_before)
        self._unexplored = {0: total_bytes.bit_length()} if total_bytes else {}

    def minimax_cuts(self, n_shards: int) -> list[int]:
        """Return the shard boundaries as byte offsets, from 0 to the total size.

        Allowing cuts anywhere in unexplored ranges gives a lower bound on the capacity. Once no cut falls in such
        a range, the capacity is therefore the true minimum.
        """
        total_bytes = self._known[-1]
        while True:
            capacity = bisect_left(
                range(total_bytes + 1),
                total_bytes,
                key=lambda size: self._fill(size, n_shards)[-1],
            )
            cuts = self._fill(capacity, n_shards)
            if not self._explore(cuts):
                return self._use_spare_shards(cuts, n_shards)

    def _fill(self, capacity: int, n_shards: int) -> list[int]:
        """Pack shards greedily, each with at least one group, and return the cuts. Stop early if shards run out."""
        cuts, total_bytes = [0], self._known[-1]
        while len(cuts) <= n_shards and cuts[-1] < total_bytes:
            max_end = max(
                cuts[-1] + capacity, self._known[bisect_right(self._known, cuts[-1])]
            )
            boundary = self._boundary_before(max_end)
            cuts.append(max_end if boundary in self._unexplored else boundary)
        return cuts

    def _use_spare_shards(self, cuts: list[int], n_shards: int) -> list[int]:
        """Split the largest shards in half to fill any unused shards, which equal-sized groups can leave."""
        while n_unused := n_shards + 1 - len(cuts):
            while self._explore([(start + end) // 2 for start, end in pairwise(cuts)]):
                pass
            new_cuts = []
            for start, end in sorted(
                pairwise(cuts), key=lambda shard: shard[0] - shard[1]
            ):
                interior = self._known[
                    bisect_right(self._known, start) : bisect_left(self._known, end)
                ]
                new_cuts += sorted(
                    interior, key=lambda boundary: abs(2 * boundary - start - end)
                )[:1]
            if not new_cuts:
                break
            cuts = sorted(cuts + new_cuts[:n_unused])
        return cuts

    def _boundary_before(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]

    def _explore(self, offsets: Iterable[int]) -> bool:
        """Refine the unexplored ranges containing these offsets in one Spark job. Return whether there were any."""
        buckets_by_bits = defaultdict(list)
        for start in set(map(self._boundary_before, offsets)) & self._unexplored.keys():
            bits = self._unexplored.pop(start)
            buckets_by_bits[bits].append(
                self._known[bisect_right(self._known, start)] >> bits
            )
        if not buckets_by_bits:
            return False
        for bucket in union_all(
            self._finer_pieces(bits, ids) for bits, ids in buckets_by_bits.items()
        ).collect():
            self.rows_before |= {
                bucket.first_end: bucket.first_rank,
                bucket.last_end: bucket.last_rank,
            }
            if bucket.groups > 2:
                self._unexplored[bucket.first_end] = bucket.bits
        self._known = sorted(self.rows_before)
        return True

    def _finer_pieces(self, bits: int, bucket_ids: list[int]) -> DataFrame:
        child_bits = max(bits - ZOOM_BITS, 0)
        return (
            self._groups.filter(shiftright("end", bits).isin(bucket_ids))
            .groupBy(shiftright("end", child_bits))
            .agg(
                lit(child_bits),
                count("*"),
                F.min("end"),
                F.min("rank"),
                F.max("end"),
                F.max("rank"),
            )
            .toDF(
                "piece",
                "bits",
                "groups",
                "first_end",
                "first_rank",
                "last_end",
                "last_rank",
            )
        )
