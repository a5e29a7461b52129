"""Payload parsing helpers for layout detection, timestamp formats and JSON value types."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The canonical layout sent by nearly all devices: five fields in a fixed order, ASCII only, no escapes or nulls.
_UNESCAPED_CHARS = re.sub(
    r'["\\]', "", f" {string.ascii_letters}{string.digits}{string.punctuation}"
)
_SIMPLE_STRING_PATTERN = f'"[{re.escape(_UNESCAPED_CHARS)}]*"'
_SHORT_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17})"
_CANONICAL_LAYOUT_PATTERN = (
    rf'^\{{"timestamp":(?:{_SIMPLE_STRING_PATTERN}|{_SHORT_INTEGER_PATTERN}),"id":{_SIMPLE_STRING_PATTERN},"antenna_id":{_SIMPLE_STRING_PATTERN},'
    rf'"bytes":{_SHORT_INTEGER_PATTERN},"app":{_SIMPLE_STRING_PATTERN}\}}\z'
)

# Valid epoch seconds range from the start of year 1 to the end of year 9999.
_MAX_EPOCH_SECONDS = 253402300799
_VALID_EPOCH_RANGE_SQL = f"BETWEEN -62135596800 AND {_MAX_EPOCH_SECONDS}"

# Spark's JSON reader rejects the whole payload if a number reaches this many characters. Group 1 captures all
# strings, shorter numbers and punctuation before the oversized number, and group 2 captures the number itself.
_NUMBER_LENGTH_LIMIT = 1000
_OVERSIZED_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]{{0,{_NUMBER_LENGTH_LIMIT - 2}}}+(?![-+.\deE])|[^-"\d])*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*[,}\]])"
)

_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
# ISO 8601 variants that Spark's cast does not accept: no separators, a decimal comma, or no seconds.
_MINUTE_PREFIX_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)"
_TIMESTAMP_REWRITES = {
    rf"{_MINUTE_PREFIX_PATTERN}:?(\d\d)(?:[.,](\d+))?{_UTC_OFFSET_PATTERN}\z": r"$1-$2-$3T$4:$5:$6.$7\0$8",
    rf"{_MINUTE_PREFIX_PATTERN}{_UTC_OFFSET_PATTERN}\z": "$1-$2-$3T$4:$5:00$6",
}


def has_canonical_layout(payload_col: str) -> Column:
    """Check whether the payload has the canonical JSON layout, which can be parsed by splitting on quotes."""
    return F.rlike(F.expr(f"string({payload_col})"), F.lit(_CANONICAL_LAYOUT_PATTERN))


def blank_payload_values(payload_col: str) -> Column:
    """Blank the values of canonical payloads, preserving field names and types. Other payloads are unchanged."""
    remaining_fields = b'"id":"","antenna_id":"","bytes":0,"app":""}'
    has_string_timestamp = F.startswith(payload_col, F.lit(b'{"timestamp":"'))
    blank_payload = F.when(
        has_string_timestamp, b'{"timestamp":"",' + remaining_fields
    ).otherwise(b'{"timestamp":0,' + remaining_fields)
    return F.when(has_canonical_layout(payload_col), blank_payload).otherwise(
        F.col(payload_col)
    )


def stated_time(text: str, seconds: str) -> Column:
    """Parse the device-reported timestamp, returning null if it is invalid.

    Accepts ISO 8601 ``text`` with an offset, a date and time without one (treated as UTC), or epoch ``seconds``.
    """
    rewrite_clauses = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN regexp_replace({text}, r'{pattern}', r'{replacement}')"
        for pattern, replacement in _TIMESTAMP_REWRITES.items()
    )
    normalized_sql = rf"""
        CASE
            WHEN {text} RLIKE r'{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {text}
            WHEN {text} RLIKE r'{_DATETIME_PATTERN}\z' THEN {text} || 'Z'
            {rewrite_clauses}
        END"""
    return F.expr(
        f"if({seconds} {_VALID_EPOCH_RANGE_SQL}, timestamp_seconds({seconds}), try_cast({normalized_sql} AS timestamp))"
    )


def repaired_time(text: str, seconds: str) -> Column:
    """Parse a timestamp like ``stated_time``, but also accept quoted epoch values and epoch milliseconds.

    A value is treated as milliseconds if reading it as seconds would put it beyond the year 9999.
    """
    epoch_sql = rf"coalesce({seconds}, if({text} RLIKE r'^\d+\z', try_cast({text} AS bigint), NULL))"
    is_millis_sql = (
        f"{epoch_sql} BETWEEN {_MAX_EPOCH_SECONDS + 1} AND {_MAX_EPOCH_SECONDS}999"
    )
    return F.when(
        F.expr(is_millis_sql), F.expr(f"timestamp_millis({epoch_sql})")
    ).otherwise(stated_time(text, epoch_sql))


def replace_oversized_numbers(text: Column, replacement: str) -> Column:
    """Replace JSON numbers that are too long to parse with ``replacement``, where ``$2`` is the original number."""
    sanitized = F.regexp_replace(text, _OVERSIZED_NUMBER_PATTERN, f"$1 {replacement}")
    return F.when(F.octet_length(text) > _NUMBER_LENGTH_LIMIT, sanitized).otherwise(
        text
    )


def strip_outer_brackets(payload: Column) -> Column:
    """Strip the payload's enclosing square brackets, if it has any."""
    return F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")),
        r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z",
        "$1",
    )


def null_if_out_of_range(time_col: str) -> Column:
    """Replace timestamps outside the UTC years 1 to 9999 with null."""
    return F.expr(
        f"if(unix_seconds({time_col}) {_VALID_EPOCH_RANGE_SQL}, {time_col}, NULL)"
    )


def json_integer(variant: str) -> Column:
    """Extract a 64-bit JSON integer from a variant, returning null for quoted, fractional or any other values."""
    return F.expr(
        f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"
    )


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return F.expr(f"""
        CASE substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'number'
        END""")
