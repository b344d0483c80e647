"""Strict parsing of JSON message payloads, and typed access to their fields.

Payloads are parsed into ``variant``, which preserves each field's JSON type. This distinguishes ``500``
from ``"500"``, and an explicit null from a missing field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_integer

# Matches up to the next NaN outside a JSON string.
_UP_TO_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

# Spark's variant parser limits number, string and key length and nesting depth. Payloads up to this length
# cannot exceed those limits. The general JSON parser can relax all of them except the key length limit.
_SAFE_PAYLOAD_LENGTH = 1000
# Spark builds variants recursively, so cap the nesting depth to avoid a stack overflow in the task.
MAX_NESTING = 2000
_RELAXED_PARSER_LIMITS = {
    "maxNestingDepth": str(MAX_NESTING + 2),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,10000}+"'
_UP_TO_LONG_KEY = (
    rf'\G((?:[^"]++|{_SHORT_STRING}|{_VALID_STRING}(?!\s*+:))*+){_VALID_STRING}'
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json_with_checksum(text: Column) -> Column:
    """Parse text as the JSON array ``[<text>, <checksum>]``, treating an unquoted ``NaN`` as null.

    Spark's parser ignores trailing content after the first value. The checksum is the second element
    only if the text is exactly one value, which :func:`is_single_json_value` checks. Long payloads that
    fail to parse are retried with relaxed parser limits and oversized keys replaced by empty strings.
    """
    sanitized = F.when(
        text.contains("NaN"), F.regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    ).otherwise(text)
    envelope = F.concat(
        F.lit("["), sanitized, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    fallback_json = F.concat(
        F.lit("["), F.regexp_replace(envelope, _UP_TO_LONG_KEY, '$1""'), F.lit("]")
    )
    fallback = F.get(
        F.from_json(fallback_json, "array<variant>", _RELAXED_PARSER_LIMITS), 0
    )
    return F.coalesce(
        F.try_parse_json(envelope),
        F.when(F.octet_length(text) > _SAFE_PAYLOAD_LENGTH, fallback),
    )


def is_single_json_value(parsed: Column | str, text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, given its :func:`parse_json_with_checksum` result."""
    return F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)


def is_json_object(text: Column) -> Column:
    """Return whether the text, assumed to be valid JSON, is an object."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _get_field(payload: Column | str, path: str, data_type: str) -> Column:
    # Read fields in place, because extracting the payload from its wrapper array would copy all of it.
    return F.try_variant_get(payload, f"$[0].{path}", data_type)


def _get_field_type(payload: Column | str, path: str) -> Column:
    return F.schema_of_variant(_get_field(payload, path, "variant"))


def has_field(payload: Column | str, path: str) -> Column:
    """Return whether the dotted path exists in a :func:`parse_json_with_checksum` result, even as a JSON null."""
    return _get_field(payload, path, "variant").isNotNull()


def is_object_field(payload: Column | str, path: str) -> Column:
    """Return whether the field is a JSON object."""
    return _get_field(payload, path, "struct<>").isNotNull()


def text_field(payload: Column | str, path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return F.when(
        _get_field_type(payload, path) == "STRING", _get_field(payload, path, "string")
    )


def number_field(payload: Column | str, path: str, data_type: str) -> Column:
    """Return the field if it is a JSON number, otherwise null. Integer types truncate and decimal types round."""
    return F.when(
        ~_get_field_type(payload, path).isin("STRING", "BOOLEAN"),
        _get_field(payload, path, data_type),
    )


def lenient_count_field(payload: Column | str, path: str) -> Column:
    """Coerce the field to a count: truncate numbers, parse integer strings, map true to 1 and default to 0."""
    count = F.when(
        _get_field_type(payload, path) == "STRING",
        parse_integer(_get_field(payload, path, "string")),
    )
    return F.coalesce(count.otherwise(_get_field(payload, path, "bigint")), F.lit(0))
