"""Helpers to build small test corpora. All words, labels and documents are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketry.frames import from_records

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "size",
    "words",
    "key",
    "count",
    "row",
    "kept",
    "rate",
    "copies",
    "spans",
    "score",
    "shard",
    "stratum",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, words: int, language: str = "en") -> str:
    """Generate text by sampling words uniformly from a language-specific vocabulary."""
    vocab_rng = random.Random(language)
    text_rng = random.Random(str(seed))
    vocabulary = [
        "".join(vocab_rng.choices(string.ascii_lowercase, k=vocab_rng.randint(3, 8)))
        for _ in range(400)
    ]
    return " ".join(text_rng.choices(vocabulary, k=words))


def junk(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("#*$%&|<>XQ", k=5)) for _ in range(words))


def replace_words(text: str, n_replacements: int, seed: object) -> str:
    """Replace ``n_replacements`` randomly chosen words with new tokens."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return from_records(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(2)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS`` with placeholder values."""
    return table(spark, rows, "doc_id long, text string, lang string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Ünï CODE 😀 x"),
    (9005, prose("repeated", 30)),
    (9005, prose("repeated", 30)),
    (9006, prose("long", 30_000)),
    (None, prose("no id", 30)),
]
