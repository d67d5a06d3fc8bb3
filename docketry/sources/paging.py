"""Executor-side code for segmented scans: the store interface, the pagination loop and a file-backed store.

This module imports nothing from the package and is serialized with the tasks, so the package does not need to be
installed on executors.
"""

from __future__ import annotations

import random
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq


class ThrottledError(Exception):
    """The store throttled a page request; the same request may succeed on retry."""


@dataclass(frozen=True)
class ScanRequest:
    """Filter, projection, page size and retry settings for a scan.

    Selects objects whose top-level attributes match the strings in ``equals`` and projects them to ``attributes``.
    If neither is set, every line is returned. A store may push down both; the scan applies them regardless.
    """

    equals: Mapping[str, str] = field(default_factory=dict)
    attributes: Sequence[str] | None = None
    page_size: int = 1_000
    max_retries: int = 8
    first_wait_seconds: float = 0.05
    max_wait_seconds: float = 30.0


class Page(NamedTuple):
    """An optional batch of ``line_id`` and ``item`` rows, and the next ``cursor`` (None on the last page)."""

    lines: pa.RecordBatch | None
    cursor: Any


class PagedStore(Protocol):
    """A client for a paginated item store. It is pickled and used on executors."""

    def fetch(self, shard: str, cursor: Any, request: ScanRequest) -> Page:
        """Fetch the shard's page after ``cursor``, or its first page if None. May raise ``ThrottledError``."""


def read_shard(
    store: PagedStore, shard: str, request: ScanRequest
) -> Iterator[pa.RecordBatch]:
    """Yield all pages of a shard. The cursor advances only on success, so retries never drop or duplicate rows."""
    cursor = None
    while True:
        batch, cursor = _fetch_with_retry(store, shard, cursor, request)
        if batch is not None:
            yield batch
        if cursor is None:
            return


def _fetch_with_retry(
    store: PagedStore, shard: str, cursor: Any, request: ScanRequest
) -> Page:
    for attempt in range(request.max_retries):
        try:
            return store.fetch(shard, cursor, request)
        except ThrottledError:
            backoff_seconds = min(
                request.first_wait_seconds * 2**attempt, request.max_wait_seconds
            )
            time.sleep(random.uniform(backoff_seconds / 2, backoff_seconds))
    return store.fetch(shard, cursor, request)


class FileStore:
    """A store whose shards are Parquet files of ``line_id`` and ``item``. The cursor is the open batch iterator."""

    def fetch(self, shard: str, cursor: Any, request: ScanRequest) -> Page:
        if cursor is None:
            parquet_file = pq.ParquetFile(shard.replace("s3a://", "s3://", 1))
            cursor = parquet_file.iter_batches(
                request.page_size, columns=["line_id", "item"], use_threads=False
            )
        batch = next(cursor, None)
        return Page(batch, None if batch is None else cursor)


@dataclass
class ThrottlingStore:
    """A store wrapper that simulates throttling by rejecting the first request for each shard."""

    store: PagedStore
    warm: set[str] = field(default_factory=set)

    def fetch(self, shard: str, cursor: Any, request: ScanRequest) -> Page:
        if shard not in self.warm:
            self.warm.add(shard)
            raise ThrottledError(shard)
        return self.store.fetch(shard, cursor, request)
