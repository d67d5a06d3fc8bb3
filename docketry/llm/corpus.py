"""Corpus table readers and helpers shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
    zip_with,
)

from docketry.functions.reuse import evaluate_once
from docketry.storage import materialize, materialized

Checkpointer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id because results are keyed by id."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle, in order.

    Input shorter than ``width`` yields one shingle, and empty input yields none. Each word is hashed once, then
    pairs of window hashes are combined, up to doubling the window width at each step.
    """

    def combine_windows(offset: int, hashes: Column) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, offset + 1, size(hashes)),
            lambda left, right: xxhash64(left, right),
        )

    hashes, current_width = transform(words, lambda word: xxhash64(word)), 1
    while current_width < width:
        offset = min(current_width, width - current_width)
        hashes, current_width = (
            evaluate_once(hashes, partial(combine_windows, offset)),
            current_width + offset,
        )
    return F.slice(hashes, 1, greatest(size(words) - width + 1, lit(1)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Expects a materialized table with a few numeric columns. Broadcasting it avoids shuffling document text in a
    join. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in the materialized table ``ids``, keeping all columns."""
    return _join_on_doc_id(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is null or not in the materialized table ``ids``, keeping all columns."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return docs.alias("docs").join(
        lookup_df, col("docs.doc_id") == col("listed.doc_id"), how
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table under ``spark.checkpoint.dir`` and clean up its shuffle files."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def scratch_tables() -> Iterator[Checkpointer]:
    """Yield a function like ``checkpoint_table`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            with _eager_shuffle_cleanup(df.sparkSession):
                return stack.enter_context(materialized(df))

        yield checkpoint
