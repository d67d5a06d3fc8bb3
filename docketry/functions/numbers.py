"""Strict string-to-number conversion.

The sources store numbers both as JSON numbers and as strings, so the parsers take string columns. Only ASCII
decimal notation is valid, whereas Spark's built-in casts also accept '3d', 'NaN' and '0x1p3'. Invalid input and
numbers that overflow the result type return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from docketry.functions.text import ANY_SPACE, trim

_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def _cast_if_decimal(text: Column, kind: str, exponent_pattern: str) -> Column:
    """Cast valid decimal strings. Validating first is also much faster than a failed cast, which throws internally."""
    pattern = (
        rf"\A{ANY_SPACE}*+{_MANTISSA}(?:[eE][+-]?{exponent_pattern})?{ANY_SPACE}*+\z"
    )
    return when(text.rlike(pattern), trim(text).try_cast(kind))


def _to_unbounded_double(text: Column) -> Column:
    return _cast_if_decimal(text, "double", r"\d++")


def is_number(text: Column) -> Column:
    """Check whether ``to_double`` can parse the string. Never returns null."""
    return (F.abs(_to_unbounded_double(text)) < float("inf")).eqNullSafe(True)


def to_double(text: Column) -> Column:
    return when(is_number(text), _to_unbounded_double(text))


def to_decimal(text: Column) -> Column:
    """Parse as a decimal with scale 18, which preserves 64-bit ids that would lose precision as doubles."""
    # Skip the decimal cast for long exponents: it would expand 1e-999999999 digit by digit.
    underflow_zero = when(
        _to_unbounded_double(text) == 0, lit(0).cast(_EXACT_DECIMAL_TYPE)
    )
    return coalesce(
        _cast_if_decimal(text, _EXACT_DECIMAL_TYPE, r"0*\d{1,3}"), underflow_zero
    )


def rounded(text: Column, kind: str = "bigint") -> Column:
    """Parse and round to the nearest integer, with ties rounded away from zero."""
    return F.round(to_decimal(text)).try_cast(kind)


def truncated(text: Column) -> Column:
    """Parse as a bigint, truncating any fractional part."""
    return to_decimal(text).try_cast("bigint")


def whole(text: Column) -> Column:
    """Parse as a bigint, returning null if the number has a fractional part."""
    number = to_decimal(text)
    return when(number % 1 == 0, number.try_cast("bigint"))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, for stored doubles that use NaN for a missing count."""
    return nanvl(number, lit(None))
