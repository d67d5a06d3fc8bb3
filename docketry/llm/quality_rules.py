"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame functions.

Each rule computes a ratio as an integer percentage and rejects documents above a cutoff. The cutoffs are calibrated
on labelled documents following Learn then Test (Angelopoulos et al., 2021):

1. A third of the labelled documents is used to propose, for each rule, the cutoff with the lowest error cost.
2. The other two thirds are the holdout. For each stratum, all cutoffs are loosened by a common *slack*, and an exact
   binomial test checks whether the false rejection rate on the holdout is significantly below the limit.
3. Slacks are tested from loosest to strictest until the first failure. Fixed-sequence testing needs no multiple
   testing correction of its own, and the error budget is split among the strata (Bonferroni).

With probability ``confidence``, these rules then reject at most ``max_risk`` of the good documents in every stratum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    desc,
    every,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docketry.functions.reuse import evaluate_once
from docketry.llm.corpus import (
    WORD,
    broadcast_if_small,
    read_corpus,
    checkpoint_table,
    text_or_empty,
    shingle_hashes,
    split_words,
)
from docketry.operators.joins import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
FALSE_REJECTION_COST = 4

# Rule name -> (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
}


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, calibrated to at most 5% false rejections per language."""
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 1).alias("good")
    )
    signals = checkpoint_table(
        compute_quality_signals(read_corpus(spark, data_dir), stratum="lang")
    )
    return apply_cutoffs(signals, calibrate_cutoffs(signals, labels))


def compute_quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, the counts used by ``RULES``, ``base_failed`` and ``stratum`` for each input row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if over
    ``MAX_REPEAT_PERCENT`` of its words are in repeated shingles of ``WINDOW_WORDS`` words. Null ids are preserved.
    """
    tokenized = docs.select(
        "doc_id", col(stratum).alias("stratum"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": split_words(col("text")),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_doubled_words": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    signals = tokenized.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "stratum",
    )
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by shingles that occur more than once. Shingles are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, i: Column) -> Column:
            return shingle["hash"].isin(
                get(sorted_shingles, i - 1)["hash"], get(sorted_shingles, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        shingles = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            evaluate_once(
                evaluate_once(sort_array(shingles), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return evaluate_once(shingle_hashes(words, WINDOW_WORDS), count_from_hashes)


def _rule_percent(rule: str) -> Column:
    """Return a rule's ratio as a percentage, rounded up to an integer."""
    numerator, denominator = RULES[rule]
    return ceil(100 * col(numerator) / greatest(denominator, lit(1)))


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    *,
    max_risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the ``max_<rule>`` cutoffs, ``n_good``, ``n_rejected`` and ``p_value`` for each ``stratum``.

    ``labels`` has ``doc_id`` and the boolean ``good``. Null labels are ignored, documents are deduplicated, and a
    document is good only if all its labels are. Documents that fail the base rules are excluded. Null is treated as
    a regular stratum. Strata with too few good documents to reach significance are omitted.
    """
    if not (0 < max_risk < 0.5 < confidence < 1):
        raise ValueError(
            "max_risk must lie between 0 and 0.5, and confidence between 0.5 and 1"
        )
    labelled = checkpoint_table(
        signals.filter("NOT base_failed")
        .join(labels.select("doc_id", "good").dropna(), "doc_id")
        .groupBy("doc_id", "stratum")
        .agg(
            every("good").alias("good"),
            *(F.max(_rule_percent(rule)).alias(rule) for rule in RULES),
        )
    )
    is_train = pmod(xxhash64("doc_id"), 3) == 0
    proposed = _propose_cutoffs(labelled.filter(is_train))

    excess = greatest(
        *(col(rule) - cutoff for rule, cutoff in proposed.items()), lit(0)
    )
    holdout = checkpoint_table(
        labelled.filter(~is_train & col("good"))
        .groupBy("stratum", excess.alias("excess"))
        .count()
    )
    n_strata = holdout.select("stratum").distinct().count()
    # Rejections never increase with slack, so the passing slacks are exactly those before the first failure.
    passing_tests = (
        holdout.withColumn("slack", explode(sequence(lit(0), lit(100))))
        .groupBy("stratum", "slack")
        .agg(
            F.sum("count").alias("n_good"),
            F.sum(expr("if(excess > slack, count, 0)")).alias("n_rejected"),
        )
        .withColumn(
            "p_value", binomial_p_value(col("n_rejected"), col("n_good"), max_risk)
        )
        .filter(col("p_value") <= (1 - confidence) / max(n_strata, 1))
    )
    strictest = passing_tests.groupBy("stratum").agg(
        F.min(struct("slack", "n_good", "n_rejected", "p_value")).alias("test")
    )
    cutoffs = [
        (col("test.slack") + cutoff).alias(f"max_{rule}")
        for rule, cutoff in proposed.items()
    ]
    return checkpoint_table(
        strictest.select(
            "stratum", *cutoffs, "test.n_good", "test.n_rejected", "test.p_value"
        )
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Return each rule's lowest-cost cutoff: the loosest on ties, or 100 if rejecting never reduces the cost."""
    gain = when(col("good"), -FALSE_REJECTION_COST).otherwise(1)
    grouped = (
        labelled.unpivot("good", list(RULES), "rule", "percent")
        .filter("percent > 0")
        .groupBy("rule", "percent")
    )
    window = Window.partitionBy("rule").orderBy(desc("percent"))
    cumulative_gains = grouped.agg(F.sum(gain).alias("gain")).withColumn(
        "gain", F.sum("gain").over(window)
    )
    best = (
        cumulative_gains.filter("gain > 0")
        .groupBy("rule")
        .agg(F.max(struct("gain", "percent"))["percent"] - 1)
    )
    return dict.fromkeys(RULES, 100) | dict(best.collect())


def binomial_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial CDF at ``successes``, or 1 if ``successes`` is at least the expected count."""
    log_odds = math.log(rate / (1 - rate))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k) + log_odds
        return struct(
            term.alias("term"), (term + log1p(exp(acc["total"] - term))).alias("total")
        )

    log_p0 = trials * math.log1p(-rate)
    log_probs = aggregate(
        sequence(lit(1), successes),
        struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return (
        when(successes >= trials * rate, 1.0)
        .when(successes == 0, exp(log_p0))
        .otherwise(exp(log_probs["total"]))
    )


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept`` and the comma-separated ``failed_rules``. Strata without cutoffs use only the base rules."""
    failed_rules = concat_ws(
        ",", *(when(_rule_percent(rule) > col(f"max_{rule}"), rule) for rule in RULES)
    )
    return join_lookup(signals, broadcast_if_small(cutoffs), ["stratum"]).select(
        *signals.columns,
        (~col("base_failed") & (failed_rules == "")).alias("kept"),
        failed_rules.alias("failed_rules"),
    )
