"""JSON containment predicates that compare parsed values rather than raw text."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_variant(json_col: str) -> Column:
    """Parse a JSON string as a variant. Returns null unless the entire string is a single valid JSON value."""
    # The parser stops after the first value, so wrap the input in an array to detect trailing content.
    values = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit("]"))).try_cast(
        "array<variant>"
    )
    return F.when(F.size(values) == 1, F.get(values, 0))


def has_keys(document: Column) -> Column:
    """Return whether the variant is an object with at least one key."""
    return F.coalesce(F.size(_as_map(document)) > 0, F.lit(False))


def contains(document: Column, pattern: object) -> Column:
    """Return whether the variant contains ``pattern``, given as Python dicts, lists and scalars.

    Matching is recursive. An object must have every key in the pattern, each with a matching value. An array
    must have a match for every element in the pattern. Scalars must have the same JSON type and value: 12.0
    matches 12, but ``"12"`` does not.
    """
    return F.coalesce(_contains(document, pattern), F.lit(False))


def _contains(value: Column, pattern: object) -> Column:
    if isinstance(pattern, Mapping):
        fields = _as_map(value)
        matches = fields.isNotNull()
        for key, subpattern in pattern.items():
            matches &= _contains(F.try_element_at(fields, F.lit(key)), subpattern)
        return matches
    if isinstance(pattern, list):
        elements = value.try_cast("array<variant>")
        matches = elements.isNotNull()
        for subpattern in pattern:
            matches &= _has_element(elements, subpattern)
        return matches
    value_type = F.schema_of_variant(value)
    if pattern is None:
        return value_type == "VOID"
    if isinstance(pattern, bool):
        return (value_type == "BOOLEAN") & (value.try_cast("boolean") == pattern)
    if isinstance(pattern, str):
        return (value_type == "STRING") & (value.try_cast("string") == pattern)
    if isinstance(pattern, int | float | Decimal):
        return value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (
            value.try_cast("double") == float(pattern)
        )
    raise TypeError(f"not a JSON value: {pattern!r}")


def _has_element(elements: Column, pattern: object) -> Column:
    return F.exists(elements, lambda element: _contains(element, pattern))


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string,variant>")
