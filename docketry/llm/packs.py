"""Shuffle per-word records in compressed batches ("packs").

One Spark row per word takes several times the space of the corpus itself. Instead, each task partitions its records
into numbered buckets and emits one row per bucket. Spark shuffles these rows, and a task streams through each bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from docketry.llm.words import run_starts

PACK_SCHEMA = "bucket bigint, part string, records bigint, data binary"
STREAM_RECORDS = 250_000

_ARROW_PACK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "part": pa.string(),
        "records": pa.int64(),
        "data": pa.binary(),
    }
)


def to_record_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a record array from columns. The first column determines its length."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a record array to an Arrow batch with one column per field."""
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def _encode_pack(records: np.ndarray, bucket: int, part: str | None) -> dict:
    # Byte shuffle: grouping bytes by their position in the record turns small numbers into runs of zeros.
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T.ravel()
    return {
        "bucket": bucket,
        "part": part,
        "records": len(records),
        "data": pa.compress(planes, "zstd", asbytes=True),
    }


def _decode_pack(row: dict, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(
        row["data"], row["records"] * dtype.itemsize, "zstd", asbytes=True
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype.itemsize, row["records"])
        .T.ravel()
        .view(dtype)
    )


def pack(records: np.ndarray, bucket: int, part: str | None = None) -> pa.RecordBatch:
    """Encode all records as one pack. The ``part`` name, if given, must be unique within the bucket."""
    return pa.RecordBatch.from_pylist(
        [_encode_pack(records, bucket, part)], _ARROW_PACK_SCHEMA
    )


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Encode one pack per distinct bucket, preserving record order within each."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records, buckets = records.take(order), buckets[order]
    bounds = pairwise([*run_starts(buckets), len(buckets)])
    rows = [
        _encode_pack(records[start:stop], int(buckets[start]), None)
        for start, stop in bounds
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_PACK_SCHEMA)


class Bucket:
    """The contents of one shuffled bucket: named parts for lookups and a stream of all other records."""

    def __init__(self, number: int, rows: Iterator[dict]) -> None:
        self.number = number
        self._parts: dict[str, dict] = {}
        self._rest: Iterable[dict] = ()
        for row in rows:
            if row["part"] is None:
                self._rest = chain([row], rows)
                break
            self._parts[row["part"]] = row

    def part(self, name: str, dtype: np.dtype) -> np.ndarray:
        """Return the records of a named part, or an empty array if it is missing."""
        return (
            _decode_pack(self._parts[name], dtype)
            if name in self._parts
            else np.empty(0, dtype)
        )

    def packs(self, dtype: np.dtype) -> Iterator[np.ndarray]:
        """Decode the unnamed packs lazily. They can be consumed only once."""
        return (_decode_pack(row, dtype) for row in self._rest)

    def stream(self, dtype: np.dtype) -> Iterator[np.ndarray]:
        """Like ``packs``, but concatenated into arrays of about ``STREAM_RECORDS`` records."""
        buffer, count = [], 0
        for records in self.packs(dtype):
            buffer.append(records)
            count += len(records)
            if count >= STREAM_RECORDS:
                yield np.concatenate(buffer)
                buffer, count = [], 0
        if buffer:
            yield np.concatenate(buffer)


def map_buckets(
    packs_df: DataFrame,
    num_partitions: int,
    func: Callable[[Bucket], Iterable[pa.RecordBatch]],
    schema: str = PACK_SCHEMA,
) -> DataFrame:
    """Distribute buckets round-robin over ``num_partitions`` partitions and apply ``func`` to each bucket."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket_id, bucket_rows in groupby(rows, itemgetter("bucket")):
            yield from func(Bucket(bucket_id, bucket_rows))

    partitioned_df = packs_df.select(_ARROW_PACK_SCHEMA.names).repartitionById(
        num_partitions, (col("bucket") % num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions(
        "bucket", asc_nulls_last("part")
    ).mapInArrow(process_partition, schema)
