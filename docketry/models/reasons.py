"""Infer missing archive reasons from users' free-text comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    md5,
    sort_array,
    struct,
)

from docketry.functions.text import empty_to_null, reason_key, trim, words
from docketry.functions.times import timestamp_literal, to_epoch
from docketry.operators.joins import semi_join, join_lookup, with_group_aggregates
from docketry.operators.latest import get_min_per_key
from docketry.schemas import AUDIT
from docketry.sources.tables import read_table
from docketry.storage import materialize

TRAIN_CUTOFF = "2024-01-01"

# Dirichlet smoothing: total pseudocount added to each reason, distributed by overall word frequency.
SMOOTHING_WORDS = 300


def get_commented_records(audit_df: DataFrame) -> DataFrame:
    """Return deduplicated audit records that have a ``comment``, with their ``stated_reason`` if present."""
    deduplicated_df = get_min_per_key(
        audit_df.select(*AUDIT.columns), ["audit_record_id"]
    )
    return deduplicated_df.filter(trim("last_archive_comment") != "").select(
        "audit_record_id",
        "created_ts",
        empty_to_null(reason_key("last_archive_reason")).alias("stated_reason"),
        col("last_archive_comment").alias("comment"),
    )


def _train_naive_bayes(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train naive Bayes and return two tables: the prior per ``reason`` and the ``lift`` per observed word-reason pair.

    A comment with ``n`` known words scores ``log_prior + n * per_word`` for a reason, plus the lifts of its words.
    """
    word_counts_df = (
        train_df.select("reason", explode("words").alias("word"))
        .groupBy("reason", "word")
        .count()
    )
    reason_counts_df = materialize(
        train_df.groupBy("reason").agg(
            expr("count(*) AS seen"), expr("sum(size(words)) AS uses")
        )
    )
    total_words = reason_counts_df.agg(F.sum("uses")).first()[0] or 1
    pseudocount = SMOOTHING_WORDS * col("word_uses") / total_words
    lifts_df = with_group_aggregates(
        word_counts_df, ["word"], word_uses=F.sum("count")
    ).select("word", "reason", log1p(col("count") / pseudocount).alias("lift"))
    word_penalty = log(SMOOTHING_WORDS / (col("uses") + SMOOTHING_WORDS))
    return reason_counts_df.select(
        "reason", log("seen").alias("log_prior"), word_penalty.alias("per_word")
    ), materialize(lifts_df)


def infer_reasons(audit_df: DataFrame, learn_before: str) -> DataFrame:
    """Predict archive reasons with naive Bayes on word presence. Every stated reason is a class, however rare.

    Each distinct word set is scored once, against the reasons it shares a word with. Comments with no
    in-vocabulary words fall back to the most common reason.
    """
    tokenized_df = get_commented_records(audit_df).withColumn(
        "words", sort_array(array_distinct(words("comment")))
    )
    records_df = materialize(
        tokenized_df.withColumn("wording", md5(array_join("words", " "))).drop(
            "comment"
        )
    )
    is_training_row = isnotnull("stated_reason") & (
        col("created_ts") < to_epoch(timestamp_literal(learn_before))
    ).eqNullSafe(True)
    priors_df, lifts_df = _train_naive_bayes(
        records_df.filter(is_training_row).withColumnRenamed("stated_reason", "reason")
    )
    most_common_reason = priors_df.agg(
        F.max(struct("log_prior", "reason"))["reason"]
    ).first()[0]

    scoring_df = records_df.filter(~is_training_row)
    words_df = scoring_df.select("wording", explode("words").alias("word")).distinct()
    known_words_df = semi_join(words_df, lifts_df.select("word"))
    words_with_counts_df = known_words_df.withColumn(
        "known", count("*").over(Window.partitionBy("wording"))
    )
    # Decimal sums are exact, so ties do not depend on row order.
    total_lift = F.sum(col("lift").cast("decimal(12,8)")).alias("lift")
    total_lifts_df = (
        words_with_counts_df.join(lifts_df, "word")
        .groupBy("wording", "known", "reason")
        .agg(total_lift)
    )
    score = expr("log_prior + known * per_word + lift")
    best_reasons_df = (
        join_lookup(total_lifts_df, priors_df, ["reason"])
        .groupBy("wording")
        .agg(F.max(struct(score, "reason")).alias("best"))
    )
    predicted_reason = coalesce("best.reason", lit(most_common_reason)).alias(
        "predicted_reason"
    )
    return join_lookup(scoring_df, best_reasons_df, ["wording"]).select(
        "audit_record_id", "stated_reason", predicted_reason
    )


def archive_reason_model(
    spark: SparkSession, data_dir: str, learn_before: str = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the archive reason for every commented record outside the training set."""
    return infer_reasons(read_table(spark, data_dir, AUDIT), learn_before)
