"""Strict JSON parsing for downloaded text."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON envelope around the input uses random keys so the input cannot spoof or override them.
_ITEMS_KEY = f"items_{secrets.token_hex(16)}"
_END_SENTINEL_KEY = f"end_{secrets.token_hex(16)}"
_CORRUPT_RECORD_COLUMN = "_parse_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_VALUE_END = r"\s*+[,\]}]"
# Each match is anchored to the end of the previous one, so digits in strings are always skipped.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?={_VALUE_END})'


def bind_parsed(parsed: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(parsed)``, evaluating ``parsed`` once however often it is referenced."""
    return F.transform(F.array(parsed), func)[0]


def is_enclosed_in_braces(text: Column) -> Column:
    """Check that trimmed text starts with '{' and ends with '}'. Most corrupt downloads fail."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return trimmed.startswith("{") & trimmed.endswith("}")


def quote_numbers(text: Column) -> Column:
    """Quote the numeric literals in JSON text so that parsing preserves their formatting.

    Spark would otherwise read 750.50 as '750.5' and 1e3 as '1000.0'.
    """
    quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(rf"\d{_VALUE_END}"), quoted).otherwise(text)


def extract_element_skeletons(text: Column, key: str) -> Column:
    """Return the elements of the JSON array at ``key`` with all strings emptied, for type checks.

    A skeleton starts with '[' or '{' only if its element is an array or an object.
    """
    skeleton_json = F.regexp_replace(F.get_json_object(text, f"$.{key}"), _STRING, '""')
    return F.from_json(skeleton_json, "array<string>")


def parse_object(text: Column, *fields: str) -> Column:
    """Parse a JSON object into a struct with the given DDL ``fields``, such as ``"id bigint"``.

    Returns null unless the entire text is exactly one object and its fields have the declared
    types. ``from_json`` alone ignores trailing content after the first value, so the text is
    parsed as the first item of an array whose second item must be an end sentinel.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS_KEY}":['), text, F.lit(f',{{"{_END_SENTINEL_KEY}":true}}]}}')
    )
    item_schema = ", ".join([*fields, f"{_END_SENTINEL_KEY} boolean"])
    parsed = F.from_json(
        wrapped,
        f"{_ITEMS_KEY} array<struct<{item_schema}>>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        items = envelope[_ITEMS_KEY]
        is_valid = (
            envelope[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(items, 0))

    return bind_parsed(parsed, unwrap_if_valid)
