"""Strict JSON parsing that rejects malformed documents.

Spark's parser is lenient in two ways. It ignores trailing content after the first value, so each document is
parsed as the first element of an array that ends in a sentinel: the sentinel is the second element only
if the document was exactly one value. The sentinel contains a hash of the document, so the document cannot
forge it. The parser also continues after an error inside a field, so the array is wrapped in a record whose
corrupt-record column reports such errors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.once import evaluate_once

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = "_end_of_document"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _build_sentinel(digest: Column) -> Column:
    return F.concat(F.lit(f'{{"{_SENTINEL_KEY}":"'), digest, F.lit('"}'))


def _parse_with_sentinel(
    text: Column, element_type: str, callback: Callable[[Column, Column], Column]
) -> Column:
    """Append the sentinel and return ``callback(parsed, digest)``, hashing and parsing the text only once."""

    def parse(digest: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"parts":['), text, F.lit(","), _build_sentinel(digest), F.lit("]}")
        )
        parsed = F.from_json(
            wrapped, f"parts array<{element_type}>, error string", _STRICT_OPTIONS
        )
        return evaluate_once(parsed, lambda value: callback(value, digest))

    return evaluate_once(F.md5(text), parse)


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields`` (DDL), or return null if it is not exactly one JSON object.

    Fields with a type mismatch are null. Only then is the text parsed again, to check that it is well-formed.
    """

    def get_single_object(parsed: Column, digest: Column) -> Column:
        parts = parsed["parts"]
        is_single_object = (F.array_size(parts) == 2) & (
            F.get(parts, 1)[_SENTINEL_KEY] == digest
        )
        return F.when(
            is_single_object & (parsed["error"].isNull() | is_json(text)),
            F.get(parts, 0),
        )

    return _parse_with_sentinel(
        text, f"struct<{fields}, {_SENTINEL_KEY} string>", get_single_object
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type."""

    def is_single_value(parsed: Column, digest: Column) -> Column:
        parts = parsed["parts"]
        return (
            F.get(parts, 1).eqNullSafe(_build_sentinel(digest))
            & (F.array_size(parts) == 2)
            & parsed["error"].isNull()
        )

    return _parse_with_sentinel(text, "string", is_single_value)


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def extract_string_elements(array_text: Column) -> Column:
    """Return the string elements of a JSON array, skipping other types; null if the text is not an array.

    Strings are tagged with a prefix before parsing, because the parser returns every element as text.
    """
    elements = F.from_json(
        F.regexp_replace(array_text, _STRING_PATTERN, '"=$1"'), "array<string>"
    )
    tagged_strings = F.filter(elements, lambda element: element.startswith("="))
    return F.transform(tagged_strings, lambda element: F.substr(element, F.lit(2)))


def quote_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys`` so that parsing preserves their original formatting."""
    return F.regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )
