"""Parallel scans of a paginated, rate-limited item store.

A store is divided into segments, and a segment into one or more *shards*: ranges of lines that can be paginated
independently. Executors page through the shards, so a large segment is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from docketry.functions import json_values as J
from docketry.functions.numbers import rounded
from docketry.plans.audit import ARCHIVE_ACTION
from docketry.schemas import AUDIT_ITEMS
from docketry.sources import paging
from docketry.sources.paging import (
    ThrottlingStore,
    FileStore,
    PagedStore,
    ScanRequest,
    read_shard,
)
from docketry.sources.tables import read_table
from docketry.storage import scratch_path

cloudpickle.register_pickle_by_value(paging)

# Maps each audit column to its top-level source attribute in an archive scan.
ARCHIVE_ATTRIBUTES = {
    "audit_record_id": "auditRecordId",
    "document_id": "documentId",
    "created_ts": "createdTs",
    "action_type": "actionType",
    "last_archive_reason": "lastArchiveReason",
    "last_archive_comment": "lastArchiveComment",
}

_LINES_SCHEMA = "line_id bigint, scan_segment int, item string"


def scan_store(
    store: PagedStore, shards_df: DataFrame, request: ScanRequest
) -> DataFrame:
    """Return ``line_id``, ``scan_segment`` and content for each matching line in ``shards_df`` (scan_segment, shard).

    The content is an ``attributes`` struct of strings if the request has a projection, otherwise the full ``item``.
    Python handles only pagination and retries; Spark parses, filters and projects the raw pages.

    Throttled requests are retried a bounded number of times; any other error fails the task. A retried task
    rereads its shards from the start, and Spark discards the output of the failed attempt.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"line_id": pa.int64(), "scan_segment": pa.int32(), "item": pa.string()}
        )
        for batch in batches:
            for shard_row in batch.to_pylist():
                for page in read_shard(store, shard_row["shard"], request):
                    segment = pa.repeat(shard_row["scan_segment"], len(page))
                    yield pa.record_batch(
                        [page["line_id"], segment, page["item"]], schema=schema
                    )

    num_partitions = shards_df.sparkSession.sparkContext.defaultParallelism
    return _apply_scan_request(
        shards_df.select("scan_segment", "shard")
        .repartition(num_partitions)
        .mapInArrow(read_partition, _LINES_SCHEMA),
        request,
    )


def _apply_scan_request(lines_df: DataFrame, request: ScanRequest) -> DataFrame:
    if not request.equals and request.attributes is None:
        return lines_df
    for value in request.equals.values():
        if value.isascii() and value.isalnum():
            lines_df = lines_df.filter(J.may_contain_word(col("item"), value))
    items_df = J.with_parsed_json(
        lines_df, "item", J.shape(*request.equals, *request.attributes or ())
    )
    parsed = col("parsed")
    for key, value in request.equals.items():
        items_df = items_df.filter(J.as_string(parsed[key]) == value)
    attributes = struct(
        *(J.as_text(parsed[key]).alias(key) for key in request.attributes or ())
    )
    content = (
        col("item") if request.attributes is None else attributes.alias("attributes")
    )
    return items_df.filter(parsed.isNotNull()).select(
        "line_id", "scan_segment", content
    )


def write_shards(lines_df: DataFrame, path: str) -> DataFrame:
    """Write exported lines as evenly sized ``FileStore`` shards, each holding a line range of one segment."""
    sort_columns = ["scan_segment", "line_id"]
    partitioned_df = (
        lines_df.select(*sort_columns, "item")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    partitioned_df.write.partitionBy("scan_segment").parquet(path)
    stored_df = lines_df.sparkSession.read.schema(_LINES_SCHEMA).parquet(path)
    return stored_df.select(
        "scan_segment", col("_metadata.file_path").alias("shard")
    ).distinct()


def scan_segmented(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Fetch the top-level attributes of archive actions from the audit export, with simulated throttling."""
    shards_df = write_shards(
        read_table(spark, data_dir, AUDIT_ITEMS), scratch_path(spark, "shards")
    )
    request = ScanRequest(
        {"actionType": ARCHIVE_ACTION}, list(ARCHIVE_ATTRIBUTES.values()), page_size
    )
    items_df = scan_store(ThrottlingStore(FileStore()), shards_df, request)
    attributes = [
        col(f"attributes.{key}").alias(column)
        for column, key in ARCHIVE_ATTRIBUTES.items()
    ]
    return items_df.select("line_id", "scan_segment", *attributes).withColumn(
        "created_ts", rounded(col("created_ts"))
    )
