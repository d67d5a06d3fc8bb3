"""Detect and mask personal data (PII).

Regexes with validation checks detect e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
A semi-Markov conditional random field (see ``span_crf``) uses shape and context to detect what regexes cannot: names,
street addresses, local phone numbers, account and social security numbers, dates of birth and secrets. No shuffle is
required.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    udf,
    xxhash64,
)

from docketry.llm.corpus import read_corpus, text_or_empty
from docketry.llm.personal_examples import generate_synthetic_examples
from docketry.llm.span_crf import Span, SpanModel, fit_span_model
from docketry.llm.words import TextBatch, chunk_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")
CONTEXT_DOCUMENTS = 300
# Entities are far rarer in a corpus than in the training data, so a span must clear this log-odds margin.
DEFAULT_SPAN_PENALTY = 2.0

_CHUNK_BYTES = 1 << 20
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = "array<struct<kind string, start long, end long, by_pattern boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as 'kind:start:end', with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, data_dir)
    spans_df = find_personal_data(docs, fit_personal_data_model(docs))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def fit_personal_data_model(
    docs: DataFrame, num_context_docs: int = CONTEXT_DOCUMENTS
) -> SpanModel:
    """Train on synthetic entities inserted into lines from ``num_context_docs`` documents, sampled by hash.

    Lines with a digit or an ``@`` are skipped, as they may contain real entities. To train on manually labelled
    examples, call ``fit_span_model`` instead.
    """
    sample_df = docs.select(
        text_or_empty().alias("text"), xxhash64("doc_id", "text").alias("order")
    ).orderBy("order")
    lines = [
        line
        for row in sample_df.take(num_context_docs)
        for line in row.text.splitlines()
    ]
    return fit_span_model(
        generate_synthetic_examples(
            [line for line in lines if not re.search("[0-9@]", line)]
        )
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, span_penalty: float = DEFAULT_SPAN_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` and ``masked`` text, in which every span is replaced by ``[kind]``.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``. Spans are ordered by start,
    then kind. Pattern spans are always kept and may overlap; model spans are added unless a pattern span contains them.
    Null or empty text yields no spans and an empty masked string. Rows with null ids are preserved.
    """

    @arrow_udf(_SPANS_TYPE)
    def personal_spans(texts: pa.Array) -> pa.Array:
        spans = [
            doc_spans
            for chunk in chunk_texts(texts, _CHUNK_BYTES)
            for doc_spans in _detect_spans(chunk, model, span_penalty)
        ]
        return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))

    spans_df = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "spans", personal_spans("text")
    )
    return spans_df.select(
        "doc_id",
        "spans",
        udf(_mask_spans, "string", useArrow=True)("text", "spans").alias("masked"),
    )


def _mask_spans(text: str, spans: list) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span["end"] > cursor:
            segments += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = span["end"]
    return "".join([*segments, text[cursor:]])


def _detect_spans(
    chunk: pa.Array, model: SpanModel, span_penalty: float
) -> Iterator[list[tuple]]:
    may_match = pc.match_substring_regex(chunk, "[0-9@]").to_pylist()
    for i, model_spans in enumerate(model.tag(TextBatch(chunk), span_penalty)):
        pattern_spans = find_pattern_spans(chunk[i].as_py()) if may_match[i] else []
        starts, max_ends = [span.start for span in pattern_spans], [
            0,
            *accumulate((span.end for span in pattern_spans), max),
        ]
        new_spans = [
            span
            for span in model_spans
            if max_ends[bisect_right(starts, span.start)] < span.end
        ]
        yield sorted(
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in new_spans],
            key=_span_sort_key,
        )


def _span_sort_key(span: tuple) -> tuple[int, int]:
    kind, start = span[:2]
    return start, (
        PATTERN_KINDS.index(kind) if kind in PATTERN_KINDS else len(PATTERN_KINDS)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    rules = [
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _passes_luhn),
        ("phone", _PHONE, _has_valid_phone_length),
    ]
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted([*_find_emails(text), *numeric_spans], key=_span_sort_key)


def _find_emails(text: str) -> Iterator[Span]:
    """Find e-mail spans by scanning backwards from each domain, since trying every start is quadratic in long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _has_valid_phone_length(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
