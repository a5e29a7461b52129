"""Parse raw message payloads into typed usage events, in streaming or batch. Malformed payloads never fail the job.

Parsing dominates the live layer's cost, so payloads in the canonical layout take a cheaper string-splitting fast
path. All others fall back to Spark's JSON parser. Both paths produce the same fields.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.payload import (
    has_canonical_layout,
    json_integer,
    repaired_time,
    stated_time,
    null_if_out_of_range,
    strip_outer_brackets,
    replace_oversized_numbers,
)

_SENTINEL = f"seal{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Extracts the fields from a canonical payload split on double quotes. Numeric tokens include the surrounding
# punctuation, and a quoted timestamp adds two tokens, so later fields are indexed from the end.
_FIELDS_FROM_SPLIT_SQL = """
    struct(
        if(pieces[2] = ':', pieces[3], NULL) AS time_text,
        if(pieces[2] = ':', NULL, bigint(substring_index(substr(pieces[2], 2), ',', 1))) AS seconds,
        element_at(pieces, -12) AS id,
        element_at(pieces, -8) AS antenna_id,
        bigint(substring_index(substr(element_at(pieces, -5), 2), ',', 1)) AS bytes,
        element_at(pieces, -2) AS app
    )"""


def _fields_from_payload() -> Column:
    return F.struct(
        F.expr("try_cast(payload.timestamp AS string) AS time_text"),
        json_integer("payload.timestamp").alias("seconds"),
        "payload.id",
        "payload.antenna_id",
        json_integer("payload.bytes").alias("bytes"),
        "payload.app",
    )


def _with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown.

    Filters cannot be pushed below a generator. With a plain projection, Spark would inline the expressions into
    every downstream filter and parse each payload several times.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_json_object(
    messages: DataFrame, binary: Column, object_type: str, long_number: str = '"$2"'
) -> DataFrame:
    """Add ``payload``: ``binary`` parsed as ``object_type``, or null unless it is exactly one valid UTF-8 JSON object.

    The type must be able to hold an ``id`` field. ``long_number`` is passed to ``replace_oversized_numbers``.
    """
    # Spark stops parsing after the first value, so wrap the payload in an array to make trailing content an error.
    # A payload that closes the array itself loses the sentinel element or the array's field name. Both are random,
    # so it cannot forge them.
    text = replace_oversized_numbers(
        F.try_validate_utf8(binary.cast("string")), long_number
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"id":"{_SENTINEL}"}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<{object_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    items = f"read.{_SENTINEL}"
    is_valid = f"read.damage IS NULL AND size({items}) = 2 AND try_cast(get({items}, 1).id AS string) = '{_SENTINEL}'"
    return messages.withColumn("read", parsed).selectExpr(
        "*", f"if({is_valid}, {items}[0], NULL) AS payload"
    )


def with_event_fields(messages: DataFrame, repair: bool = False) -> DataFrame:
    """Add the five event fields and ``is_object`` to every message.

    A missing or invalid field is null and does not affect the others; all five are null if the payload
    is not a JSON object. Unknown fields are ignored.

    With ``repair``, three known device faults are corrected: a single object wrapped in an array, quoted epoch
    timestamps, and epoch timestamps in milliseconds.
    """
    fallback_value = F.expr("if(usual, NULL, value)")
    parse_timestamp = repaired_time if repair else stated_time
    raw_fields = F.when(F.col("usual"), F.expr(_FIELDS_FROM_SPLIT_SQL)).when(
        F.isnotnull("payload"), _fields_from_payload()
    )
    event_fields = _with_pushdown_barrier(
        null_if_out_of_range("stated_time").alias("timestamp"),
        "sent.id",
        "sent.antenna_id",
        "sent.bytes",
        "sent.app",
        F.isnotnull("sent").alias("is_object"),
    )
    return (
        messages.withColumn("usual", has_canonical_layout("value"))
        .transform(
            with_json_object,
            strip_outer_brackets(fallback_value) if repair else fallback_value,
            schemas.PAYLOAD.simpleString(),
        )
        .withColumn("pieces", F.expr("""if(usual, split(string(value), '"'), NULL)"""))
        .withColumn("sent", raw_fields)
        .withColumn("stated_time", parse_timestamp("sent.time_text", "sent.seconds"))
        .select(*messages.columns, event_fields)
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message into a usage event. A malformed payload yields a row of nulls."""
    return with_event_fields(messages).select(*schemas.EVENT.names)
