"""Strict parsing of JSON strings whose schema is not known in advance."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches unquoted numbers that the parser would reformat: fractions, exponents and negative zero.
_LOSSY_NUMBER_PATTERN = r'(?:"\s*:|[,\[])\s*(?:-?\d+[.eE]|-0)'

# Captures the text before the next unquoted number, then the number itself. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse the text wrapped in a JSON array that ends with a sentinel holding the text's hash.

    Spark's parser stops after one value and ignores trailing content. The sentinel is the second
    and last element only if the text is exactly one JSON value.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"seal":'), F.xxhash64(text), F.lit("}]")
    )
    return F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete, strictly valid JSON value."""

    def has_sentinel(values: Column) -> Column:
        return (F.size(values) == 2) & F.get(values, 1).contains(
            F.xxhash64(text).cast("string")
        )

    return F.coalesce(
        _evaluate_once(_parse_with_sentinel(text, "string"), has_sentinel), F.lit(False)
    )


def parse_object(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map. Return null for any other input.

    Strings are unchanged, JSON null becomes null, and other values become compact JSON strings.
    Pass the result through :func:`repair_parsed_fields` before looking up any keys.
    """

    def extract_if_valid(objects: Column) -> Column:
        sentinel = F.try_element_at(F.get(objects, 1), F.lit("seal"))
        has_sentinel = (F.size(objects) == 2) & (
            sentinel == F.xxhash64(text).cast("string")
        )
        return F.when(has_sentinel, objects[0])

    return _evaluate_once(
        _parse_with_sentinel(text, "map<string,string>"), extract_if_valid
    )


def repair_parsed_fields(fields: Column, text: Column) -> Column:
    """Fix two edge cases of Spark's JSON parser in the ``fields`` parsed from ``text``.

    Unquoted numbers, which the parser round-trips through a double, are restored to their original
    text, and duplicate keys keep only their last value. All other objects are returned unchanged.
    """
    may_be_lossy = fields.isNotNull() & text.rlike(_LOSSY_NUMBER_PATTERN)
    lossless_fields = F.when(may_be_lossy, _parse_preserving_numbers(text)).otherwise(
        fields
    )
    has_duplicate_keys = F.size(F.array_distinct(F.map_keys(fields))) < F.size(fields)
    return F.when(has_duplicate_keys, _deduplicate_keys(lossless_fields)).otherwise(
        lossless_fields
    )


def _parse_preserving_numbers(text: Column) -> Column:
    """Wrap numbers in quoted markers, parse the object, then strip the markers from its values."""
    start_marker, end_marker = (
        F.concat(F.lit(bracket), F.md5(text)) for bracket in "<>"
    )
    quoted_start = F.concat(F.lit('"'), start_marker)
    quoted_end = F.concat(end_marker, F.lit('"'))
    replacement = F.concat(F.lit("$1"), quoted_start, F.lit("$2"), quoted_end)
    marked_text = F.regexp_replace(text, F.lit(_NEXT_NUMBER_PATTERN), replacement)
    fields = F.from_json(marked_text, "map<string,string>")

    def strip_markers(markers: Column) -> Column:
        return F.transform_values(
            fields,
            lambda _, value: F.aggregate(
                markers, value, lambda acc, marker: F.replace(acc, marker)
            ),
        )

    return _evaluate_once(
        F.array(quoted_start, quoted_end, start_marker, end_marker), strip_markers
    )


def _deduplicate_keys(fields: Column) -> Column:
    def with_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.key.eqNullSafe(F.get(entries, i + 1).key)
        )

    sorted_entries = F.sort_array(F.transform(F.map_entries(fields), with_index))
    return F.map_from_entries(
        _evaluate_once(sorted_entries, keep_last_per_key)["entry"]
    )


def map_literal(entries: Mapping, map_type: str) -> Column:
    """Build a map literal from JSON, which takes one JVM call instead of two per entry."""
    return F.from_json(F.lit(json.dumps(entries)), "map<string,string>").cast(map_type)
