"""Strict parsing of JSON message payloads."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    transform,
    try_validate_utf8,
    when,
)

from viewmart.schema import EVENT_COLUMNS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Randomized so that a producer can't inject this key to close the ``parse_object`` envelope.
_SENTINEL_KEY = secrets.token_hex(12)
_INTEGER_PATTERN = r"\A-?\d+\z"


def parse_object(payload: Column, data_type: str) -> Column:
    """Parse a single UTF-8 JSON object as the given struct or map type, or return null if invalid.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the
    payload is wrapped in an envelope whose sentinel key must directly follow the payload.
    """
    enveloped = concat(
        lit('{"envelope":{"payload":'),
        try_validate_utf8(payload.cast("string")),
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = from_json(
        enveloped,
        f"envelope MAP<STRING, {data_type}>, unparsed STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        keys_match = map_keys(result["envelope"]) == lit(["payload", _SENTINEL_KEY])
        return when(
            result["unparsed"].isNull() & keys_match, result["envelope"]["payload"]
        )

    # Bind the result to a lambda variable so that all three references share a single parse.
    return get(transform(array(parsed), unwrap), 0)


def parse_event(payload: Column, fields: Sequence[str]) -> Column:
    """Return the requested fields as a struct, or null if the payload isn't a single JSON object.

    Scalars are read as strings, which accepts both quoted and unquoted numbers. Only ``option``
    can have a type mismatch, and the few affected payloads are parsed again without it.
    """
    scalar_fields = [f"{name}: STRING" for name in fields if name != "option"]
    scalar_event = parse_object(payload, f"STRUCT<{', '.join(scalar_fields)}>")
    if "option" not in fields:
        return scalar_event
    option_type = EVENT_COLUMNS["option"]
    full_event = parse_object(
        payload, f"STRUCT<{', '.join([*scalar_fields, f'option: {option_type}'])}>"
    )
    return coalesce(full_event, _with_null_option(scalar_event, option_type))


def might_contain(payload: Column, word: str) -> Column:
    """Check whether the payload may contain ``word``, with no false negatives.

    ``word`` must consist of ASCII letters and underscores. This prefilter is much cheaper than
    parsing. JSON can encode any letter as a Unicode escape, so payloads with such escapes pass too.
    """
    text = payload.cast("string")
    return text.contains(word) | text.contains("\\u00")


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer. Return null for fractions, padding or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or null."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type == "STRING", "string")
        .when(value.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _with_null_option(event: Column, option_type: str) -> Column:
    null_option = lit(None).cast(option_type)
    return get(transform(array(event), lambda e: e.withField("option", null_option)), 0)
