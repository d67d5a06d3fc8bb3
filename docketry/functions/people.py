"""Extract names from the person objects nested in document items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat_ws,
    lit,
    transform,
    when,
)

from docketry.functions import json_values as J
from docketry.functions.reuse import evaluate_once
from docketry.functions.text import trim

_PERSON = J.shape("firstName", "lastName")
_ENTRIES = f"array<{J.shape('firstName', 'lastName', 'M')}>"


def _name_part(part: Column) -> Column:
    return coalesce(J.as_string(part), J.as_string(J.get_field(part, "S")), lit(""))


def person_name(person: Column) -> Column:
    """Return the trimmed 'First Last' name. If it is blank, fall back to the untrimmed first name, usually ''."""
    first_name = _name_part(person["firstName"])
    full_name = concat_ws(" ", first_name, _name_part(person["lastName"]))
    return when(
        person.isNotNull(),
        evaluate_once(
            trim(full_name), lambda name: when(name == "", first_name).otherwise(name)
        ),
    )


def first_person(*candidates: Column) -> Column:
    """Return the first candidate that is a non-empty object, cast to a person struct."""
    return J.try_cast_variant(
        coalesce(
            *(when(J.is_non_empty_object(person), person) for person in candidates)
        ),
        _PERSON,
    )


def listed_people(people: Column) -> Column:
    """Return the entries of a plain or ``L``-wrapped array, or null for non-arrays. Non-object entries become null."""
    return coalesce(
        J.try_cast_variant(people, _ENTRIES), J.get_field(people, "L", _ENTRIES)
    )


def person_of(entry: Column) -> Column:
    """Return the person struct from a plain or ``M``-wrapped ``listed_people`` entry, or null for non-objects."""
    return when(entry["M"].isNull(), entry.dropFields("M")).otherwise(
        J.try_cast_variant(entry["M"], _PERSON)
    )


def distinct_names(entries: Column) -> Column:
    """Return the distinct names from ``listed_people`` entries in order of first appearance. Never returns null."""
    names = transform(transform(entries, person_of), person_name)
    return coalesce(array_except(names, array(lit(None))), array())
