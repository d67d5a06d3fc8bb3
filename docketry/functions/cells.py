"""Parse and clean manually entered report cells. Each function takes the cell value as a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from docketry.functions.numbers import to_double
from docketry.functions.reuse import evaluate_once
from docketry.functions.text import trim

# Placeholders that spreadsheets and DataFrame libraries write for missing timestamps.
MISSING_TIMES = ("", "NaT", "NaN")

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_ISO = rf"\A{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_OFFSET}?)?\z"
_WALL_CLOCK = r"\A.{10}(?:.\d\d:\d\d(?::\d\d)?)?"
_MONTH_FIRST = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def _strip_currency_symbols(text: Column) -> Column:
    return regexp_replace(text, "[$,]", "")


def money(text: Column) -> Column:
    """Parse a number or a currency string such as '$25,000.00' as a double, or return null if invalid."""
    return to_double(_strip_currency_symbols(text))


def is_blank_money(text: Column) -> Column:
    return text.isNull() | (trim(_strip_currency_symbols(text)) == "")


def _normalize_to_iso(text: Column) -> Column:
    reordered_date = regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    return when(text.rlike(_ISO), regexp_extract(text, _WALL_CLOCK, 0)).when(
        text.rlike(_MONTH_FIRST), reordered_date
    )


def wall_clock(text: Column) -> Column:
    """Parse an ISO or M/d/yyyy string as ``timestamp_ntz`` with second precision. Any UTC offset is ignored."""
    return evaluate_once(trim(text), _normalize_to_iso).try_cast("timestamp_ntz")


def is_blank_time(text: Column) -> Column:
    return text.isNull() | trim(text).isin(*MISSING_TIMES)
