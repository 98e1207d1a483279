"""Strict, lossless JSON parsing with ``from_json``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substring,
    when,
)

from foliomill.functions.columns import evaluate_once

_SENTINEL = secrets.randbits(59)
_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}

# Every repetition is possessive and each match resumes where the last ended (\G), so a document of any
# length is scanned once, without backtracking, and string contents are never mistaken for JSON syntax.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
_NEXT_FRACTION = (
    rf'\G((?:[^"\dNI-]++|"{_REST_OF_STRING}|{_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)
_MAY_HOLD_FRACTION = r":\s*+(?:-?\d++[.eE]|-0|-?I|N)"
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+)"({_REST_OF_STRING})'


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct or map, or null unless it is exactly one JSON object matching ``schema``.

    On its own ``from_json`` ignores trailing content and returns partial results. To detect both, the text is
    parsed as the only element of an array inside an envelope object. The envelope ends with a random sentinel,
    so the input cannot forge its closing sequence.
    """
    envelope = concat(lit('{"items":['), text, lit(f'],"seal":{_SENTINEL}}}'))
    parsed = from_json(
        envelope, f"items array<{schema}>, seal bigint, error string", _OPTIONS
    )

    def extract_single_item(result: Column) -> Column:
        is_valid = (
            (result["seal"] == _SENTINEL)
            & result["error"].isNull()
            & (size(result["items"]) == 1)
        )
        return when(is_valid, get(result["items"], 0))

    return evaluate_once(parsed, extract_single_item)


def quote_fractions(text: Column) -> Column:
    """Quote JSON numbers that are not plain integers to preserve their original formatting.

    Read into a string field, ``1.50`` would otherwise become ``1.5`` and ``0.0004`` would become ``4.0E-4``.
    """
    rewritten = regexp_replace(text, _NEXT_FRACTION, '$1"$2"')
    return when(text.rlike(_MAY_HOLD_FRACTION), rewritten).otherwise(text)


def mark_string_values(text: Column) -> Column:
    """Prefix every JSON string value with a quote character so that :func:`json_type` can identify it."""
    return regexp_replace(text, _NEXT_STRING_VALUE, r'$1"\\"$2')


def json_type(value: Column) -> Column:
    """Infer the JSON type of a value that was read as a string after :func:`mark_string_values`."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
