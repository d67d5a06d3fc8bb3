"""Extract recurring topics from archive comments, at a finer granularity than the predefined reasons.

A comment usually consists of a few short remarks, so it is split into phrases at punctuation. Distinct
phrases are clustered by the cosine distance of their TF-IDF vectors, weighted by frequency. A comment counts
toward every topic assigned to one of its phrases.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    log1p,
    max_by,
    posexplode,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from docketry.frames import union_all
from docketry.functions.text import string_array_literal, words
from docketry.models.clusters import assign_clusters
from docketry.models.reasons import get_commented_records
from docketry.operators.joins import join_lookup
from docketry.operators.latest import get_top_k_per_key
from docketry.schemas import AUDIT
from docketry.sources.tables import read_table
from docketry.storage import materialize

NUM_TOPICS = 48
# Terms are hashed into this many slots, so none is dropped regardless of vocabulary size.
NUM_TERM_FEATURES = 2**14
NUM_TOP_TERMS = 6
NO_TOPIC = -1


def _extract_phrases(records_df: DataFrame) -> DataFrame:
    """Return one row per record and distinct ``phrase`` in its comment, normalized to lowercase words."""
    raw_phrases = split("comment", r"[.,;:!?]+(?:\s|$)|[\r\n]+")
    phrases = array_distinct(
        transform(raw_phrases, lambda phrase: array_join(words(phrase), " "))
    )
    return records_df.select(
        "audit_record_id", "stated_reason", posexplode(phrases).alias("place", "phrase")
    )


def _cluster_phrases(occurrences_df: DataFrame, topics: int, seed: int) -> DataFrame:
    """Cluster distinct phrases with non-empty ``terms`` and return them with their ``count`` and ``topic_no``."""
    stop_words = string_array_literal(StopWordsRemover.loadDefaultStopWords("english"))
    terms = F.filter(
        array_except(split("phrase", " "), stop_words),
        lambda term: term.rlike(r"^\D{2,}$"),
    )
    tokenized_df = (
        occurrences_df.groupBy("phrase")
        .count()
        .withColumn("terms", terms)
        .filter(size("terms") > 0)
    )
    phrases_df = materialize(tokenized_df.sortWithinPartitions("phrase"))
    if phrases_df.isEmpty():
        return phrases_df.withColumn("topic_no", lit(0))

    hashed_df = HashingTF(
        inputCol="terms", outputCol="slots", numFeatures=NUM_TERM_FEATURES
    ).transform(phrases_df)
    idf_model = IDF(inputCol="slots").fit(hashed_df)
    idf_weights = Vectors.dense(np.log1p(np.exp(idf_model.idf.toArray())))
    tfidf_df = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="slots", outputCol="features"
    ).transform(hashed_df)
    kmeans = KMeans(
        k=topics,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="count",
        predictionCol="topic_no",
    )
    return materialize(
        assign_clusters(tfidf_df, kmeans)[0].select(*phrases_df.columns, "topic_no")
    )


def _get_top_terms(phrases_df: DataFrame) -> DataFrame:
    """Return each topic's top terms by TF-IDF weight, dropping those below a quarter of its highest weight."""
    terms_df = phrases_df.select("topic_no", explode("terms").alias("term"), "count")
    idf_df = terms_df.groupBy("term").agg(
        log1p(phrases_df.count() / count("*")).alias("rarity")
    )
    term_counts_df = join_lookup(
        terms_df.groupBy("topic_no", "term").agg(F.sum("count").alias("uses")),
        idf_df,
        ["term"],
    )
    weighted_df = term_counts_df.withColumn("weight", col("uses") * col("rarity"))
    ranked_df = get_top_k_per_key(
        weighted_df, ["topic_no"], [desc("weight"), asc("term")], NUM_TOP_TERMS, "place"
    )
    term_lists_df = ranked_df.groupBy("topic_no").agg(
        expr("sort_array(collect_list(struct(place, weight, term))) AS terms")
    )
    top_terms = F.filter(
        "terms", lambda term: 4 * term["weight"] >= col("terms")[0]["weight"]
    )
    return term_lists_df.select("topic_no", top_terms["term"].alias("top_terms"))


def extract_comment_topics(
    audit_df: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return one row per topic. A low ``main_reason_share`` means the topic spans several archive reasons.

    Comments containing only stop words, numbers and symbols are counted under ``NO_TOPIC`` rather than dropped.
    """
    occurrences_df = materialize(_extract_phrases(get_commented_records(audit_df)))
    records_df = occurrences_df.filter("place = 0")
    total_comments = records_df.count()
    phrases_df = _cluster_phrases(occurrences_df, topics, seed)
    assigned_df = join_lookup(
        occurrences_df, phrases_df.select("phrase", "topic_no"), ["phrase"], "inner"
    )
    unassigned_df = records_df.join(
        assigned_df, "audit_record_id", "left_anti"
    ).withColumn("topic_no", lit(NO_TOPIC))

    typical_phrases_df = phrases_df.groupBy("topic_no").agg(
        max_by("phrase", struct("count", "phrase")).alias("typical_phrase")
    )
    reason_counts_df = (
        union_all([assigned_df, unassigned_df])
        .groupBy("topic_no", "stated_reason")
        .agg(count_distinct("audit_record_id").alias("records"))
        .withColumn("stated", when(isnotnull("stated_reason"), col("records")))
    )
    topic_stats_df = reason_counts_df.groupBy("topic_no").agg(
        F.sum("records").alias("comment_count"),
        try_divide(F.sum("records"), lit(total_comments)).alias("comment_share"),
        max_by("stated_reason", struct("stated", "stated_reason")).alias("main_reason"),
        (F.max("stated") / F.sum("stated")).alias("main_reason_share"),
    )
    summary_df = (
        _get_top_terms(phrases_df)
        .join(typical_phrases_df, "topic_no")
        .join(topic_stats_df, "topic_no", "right")
    )
    return summary_df.withColumn("top_terms", coalesce("top_terms", array()))


def archive_comment_topics(
    spark: SparkSession, data_dir: str, topics: int = NUM_TOPICS
) -> DataFrame:
    """Summarize each archive comment topic with its top terms, typical phrase, size and most common reason."""
    return extract_comment_topics(read_table(spark, data_dir, AUDIT), topics)
