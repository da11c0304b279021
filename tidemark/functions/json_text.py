"""Strict JSON decoding on top of ``from_json``.

By default, ``from_json`` ignores trailing content after the first value, accepts an object as a
one-element array and coerces numbers to strings. Wrapping the text in an envelope and declaring
type-sensitive fields as VARIANT makes these cases detectable. The envelope's keys are derived
from a hash of the text, so the input cannot spoof them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    when,
    xxhash64,
)

from tidemark.functions.columns import evaluate_once
from tidemark.functions.numbers import finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def decode_json(
    text: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` once and apply ``extract`` to the parsed document.

    Return null unless ``text`` is exactly one well-formed JSON value that fully conforms to ``schema``.
    """
    document_key = _checksum(text)
    sentinel_key = concat(lit("/"), document_key)

    def unwrap(parsed: Column) -> Column:
        document = get(map_values(parsed.parts), 0)
        is_valid = parsed.corrupt.isNull() & (
            map_keys(parsed.parts) == array(document_key, sentinel_key)
        )
        return when(is_valid & document.isNotNull(), extract(document))

    envelope = format_string(
        '{"parts": {"%s": %s, "%s": null}}', document_key, text, sentinel_key
    )
    return evaluate_once(
        from_json(
            envelope,
            f"parts MAP<STRING, {schema}>, corrupt STRING",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def is_one_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    sentinel = _checksum(text)
    values = from_json(
        format_string("[%s, %s]", text, sentinel), "ARRAY<STRING>", _STRICT_JSON_OPTIONS
    )
    return text.isNotNull() & get(values, 1).eqNullSafe(sentinel)


def is_string_or_missing(variant: Column) -> Column:
    """Check whether a VARIANT field is a JSON string, null or missing."""
    return variant.isNull() | schema_of_variant(variant).isin("STRING", "VOID")


def json_string(variant: Column) -> Column:
    """Return the value of a VARIANT field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_number(variant: Column) -> Column:
    """Return the value of a VARIANT field if it is a finite JSON number, otherwise null."""
    return when(
        schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite(variant.try_cast("double")),
    )
