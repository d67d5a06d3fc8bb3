"""Trimming, case conversion and join key normalization for manually entered text."""

from __future__ import annotations

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

# Every character with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ANY_SPACE = r"\p{IsWhite_Space}"


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a string array literal, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def trim_end(text: Column | str) -> Column:
    """Trim trailing whitespace, using a temporary prefix to preserve leading whitespace."""
    return substr(trim(concat(lit("|"), text)), lit(2))


def null_to_empty(column: str) -> Column:
    """Replace null with '', preserving the column name."""
    return coalesce(column, lit("")).alias(column)


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def _strip_non_alphanumeric(text: Column | str) -> Column:
    return regexp_replace(text, "[^A-Za-z0-9]+", "")


def name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII alphanumerics so that matching ignores spacing and punctuation."""
    return lower(_strip_non_alphanumeric(name))


def claim_key(number: Column | str) -> Column:
    """Normalize a claim number to uppercase ASCII alphanumerics. Placeholders with no digits become null."""
    return when(
        regexp_like(number, lit("[0-9]")), upper(_strip_non_alphanumeric(number))
    )


def composite_key(*parts: Column | str) -> Column:
    """Concatenate parts into a join key. Return null if any is null or empty, so missing values never match."""
    return concat(*(concat(empty_to_null(part), lit("|")) for part in parts))


def reason_key(reason: Column | str) -> Column:
    """Normalize an archive reason: lowercase ASCII letters, then collapse and trim whitespace."""
    return F.trim(regexp_replace(ascii_lower(reason), f"{ANY_SPACE}+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def camel_case(label: Column | str) -> Column:
    """Convert to camelCase, splitting on spaces and dropping symbols: 'Verify Close Date/Time' -> verifyCloseDatetime."""
    normalized = F.trim(regexp_replace(ascii_lower(label), "[^a-z0-9 ]+", ""))

    def capitalize_unless_first(word: Column, index: Column) -> Column:
        capitalized = overlay(word, ascii_upper(substring(word, 1, 1)), 1)
        return when(index == 0, word).otherwise(capitalized)

    return array_join(transform(split(normalized, " +"), capitalize_unless_first), "")


def snake_case(text: Column | str) -> Column:
    return ascii_lower(regexp_replace(text, "[A-Z]", "_$0"))
