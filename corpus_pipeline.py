"""Build training shards from a raw corpus: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing ``labels`` and ``benchmark``. Every stage except the last only filters ``docs``, preserving any
extra columns. Empty input produces empty output, and nulls in columns other than ``doc_id`` and ``text`` pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from docketry.llm.corpus import (
    read_corpus,
    checkpoint_table,
    semi_join_ids,
    anti_join_ids,
)
from docketry.llm.decontamination import find_leaks
from docketry.llm.jaccard_join import jaccard_join
from docketry.llm.mixing import mix_languages
from docketry.llm.quality_classifier import TOP_GRADE, fit_grader, labels_to_ratings
from docketry.llm.sharding import assign_shards

SHARDS = 40


def keep_top_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents the ordinal classifier rates as junk or toxic. Duplicates are kept."""
    return fit_grader(
        docs, labels_to_ratings(read_corpus(spark, sf_dir, "labels"))
    ).select(docs, TOP_GRADE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate repeated rows.

    Rows with no words or no id are never treated as duplicates and are kept.
    """
    components_df = jaccard_join(docs).documents
    id_stats_df = components_df.groupBy("doc_id").agg(
        expr("every(doc_id != component_id) AS is_copy"), count("*").alias("rows")
    )
    duplicate_ids = checkpoint_table(id_stats_df.filter("is_copy OR rows > 1"))
    unique_df = anti_join_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("NOT is_copy")
    return (
        unique_df
        if repeated_ids.isEmpty()
        else unique_df.union(
            semi_join_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every id whose text contains at least half of a benchmark item. Rows with no words or no id are kept."""
    return anti_join_ids(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_to_language_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample languages above their target weight, without replacement. Rows with no words or no id are dropped."""
    return mix_languages(docs, read_corpus(spark, sf_dir, "labels"), max_rate=1).draw(
        docs
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards balanced by byte size, returning ``doc_id``, ``size``, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_top_grade),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_language_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
