"""Parse loosely typed JSON.

Each JSON string is parsed once into a declared schema: a struct whose loosely typed leaf fields are VARIANT.
A missing key becomes SQL null, an explicit JSON null becomes a VARIANT null, and a struct or array field with a
mismatched type becomes SQL null. Leaf fields declared as ``string`` are converted as in ``as_text``.

Numbers converted to strings keep their exact value in normalized form: 12.50 becomes '12.5' and 1e3 becomes '1000.0'.
Numbers that exceed VARIANT precision are read verbatim as strings, so no digits are lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from docketry.functions.numbers import is_number
from docketry.functions.reuse import with_columns_no_pushdown, evaluate_once

_END_SENTINEL = "end_of_the_parsed_text"

# VARIANT has 38 digits of precision, but only 15 for numbers in scientific notation.
_TOO_LONG = r"(?:\d\.?){39}|(?:\d\.?){16,}+[eE]"
_LONG_NUMBER = rf"(?<![\w.+-])-?(?={_TOO_LONG})(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*[,\]}}])"
_UP_TO_LONG_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[^"])*+)({_LONG_NUMBER})'
)


def shape(*variant_fields: str, **typed_fields: str) -> str:
    """Build a struct DDL string with ``variant_fields`` as VARIANT and ``typed_fields`` as their given types."""
    fields = dict.fromkeys(variant_fields, "variant") | typed_fields
    return f"struct<{', '.join(f'`{key}`: {data_type}' for key, data_type in fields.items())}>"


def with_parsed_json(df: DataFrame, text: str, schema: str) -> DataFrame:
    """Parse column ``text`` into ``parsed``, which is null unless the entire string is JSON matching ``schema``."""
    wrapped_df = df.withColumn("_enclosed", _parse_with_sentinel(col(text)))
    return with_columns_no_pushdown(
        wrapped_df, parsed=_extract_enclosed_value(col("_enclosed"), schema)
    ).drop("_enclosed")


def _parse_with_sentinel(text: Column) -> Column:
    """Parse JSON wrapped in an array with an end sentinel, since Spark ignores content after the first value."""
    return try_parse_json(
        concat(
            lit("["), _quote_long_numbers(text), lit(',{"' + _END_SENTINEL + '":{}}]')
        )
    )


def _quote_long_numbers(text: Column) -> Column:
    return when(
        text.rlike("[0-9.]{16}"), regexp_replace(text, _UP_TO_LONG_NUMBER, '$1"$2"')
    ).otherwise(text)


def _extract_enclosed_value(wrapped: Column, data_type: str) -> Column:
    has_sentinel = isnotnull(
        try_variant_get(wrapped, f"$[1].{_END_SENTINEL}", "struct<>")
    )
    return when(has_sentinel, try_variant_get(wrapped, "$[0]", data_type))


def may_contain_word(text: Column, word: str) -> Column:
    """Prefilter JSON without parsing: false only if it cannot contain the alphanumeric ``word``, plain or escaped."""
    return text.contains(word) | text.contains("\\u00")


def read_or_decode(value: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to the value. If the result is null, decode the value as a JSON string and try again."""
    return coalesce(extract(value), evaluate_once(parse_embedded_json(value), extract))


def parse_embedded_json(value: Column) -> Column:
    """Parse a JSON-encoded string, returning SQL null for invalid JSON or non-string values."""
    return evaluate_once(
        evaluate_once(as_string(value), _parse_with_sentinel),
        lambda wrapped: _extract_enclosed_value(wrapped, "variant"),
    )


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a VARIANT to ``data_type``, returning null if the types are incompatible."""
    return try_variant_get(value, "$", data_type)


def get_field(value: Column, key: str, data_type: str = "variant") -> Column:
    """Return an object's field, or SQL null if the key is missing or the value is not an object.

    A path such as '$.key' is equivalent, but incurs a JVM exception for every row that lacks the key.
    """
    return try_cast_variant(value, shape(**{key: data_type}))[key]


def unwrap_typed_value(value: Column, type_tag: str) -> Column:
    """Unwrap a typed value such as ``{"S": text}``, leaving other values unchanged."""
    return coalesce(get_field(value, type_tag), value)


def is_object(value: Column) -> Column:
    return isnotnull(try_cast_variant(value, "struct<>"))


def _is_array(value: Column) -> Column:
    return isnotnull(try_cast_variant(value, "array<struct<>>"))


def is_non_empty_object(value: Column) -> Column:
    """Check whether the value is an object other than ``{}``. Never returns null."""
    return coalesce(
        size(try_cast_variant(value, "map<string,struct<>>")) > 0, lit(False)
    )


def is_numeric(value: Column) -> Column:
    """Check whether the value is a number or numeric string. Never returns null; integers skip string conversion."""
    return schema_of_variant(value).eqNullSafe("BIGINT") | is_number(as_text(value))


def json_type_of(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    variant_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(_is_array(value), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def as_text(value: Column) -> Column:
    """Return strings unquoted, nulls as SQL null, and all other values serialized as JSON."""
    return try_cast_variant(value, "string")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for anything else, including 'true' and 1."""
    return when(
        schema_of_variant(value) == "BOOLEAN", try_cast_variant(value, "boolean")
    )


def scalar_text(value: Column) -> Column:
    """Like ``as_text``, but for objects return the ``S`` field, or null if it is missing."""
    return when(is_object(value), get_field(value, "S", "string")).otherwise(
        as_text(value)
    )
