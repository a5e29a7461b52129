"""Explicit schemas for the inputs and core tables. No job infers a schema, and every field is nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_TIME = TimestampType()
_TEXT = StringType()
_LONG = LongType()

HOUR_COLUMNS = ("year", "month", "day", "hour")


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_hour_columns(schema: StructType) -> StructType:
    """Return the schema with the year, month, day and hour partition columns appended."""
    return StructType(
        [*schema.fields, *(StructField(name, IntegerType()) for name in HOUR_COLUMNS)]
    )


MESSAGE = _schema(
    offset_no=_LONG, partition_no=_LONG, received_at=_TIME, value=BinaryType()
)
# A message's JSON payload. The timestamp and bytes fields are read as variants to distinguish 5 from "5".
PAYLOAD = _schema(
    timestamp=VariantType(), id=_TEXT, antenna_id=_TEXT, bytes=VariantType(), app=_TEXT
)
EVENT = _schema(timestamp=_TIME, id=_TEXT, antenna_id=_TEXT, bytes=_LONG, app=_TEXT)
LAKE_EVENT = with_hour_columns(EVENT)

USER = _schema(id=_TEXT, name=_TEXT, email=_TEXT, quota=_LONG)
USER_LOAD = _schema(
    load_id=_LONG, effective_at=_TIME, id=_TEXT, name=_TEXT, email=_TEXT, quota=_LONG
)

ANTENNA = _schema(id=_TEXT, location=_TEXT)
ANTENNA_READING = _schema(timestamp=_TIME, id=_TEXT, metric=_TEXT, value=_LONG)

METRIC = _schema(timestamp=_TIME, id=_TEXT, value=_LONG, type=_TEXT)
OVER_QUOTA = _schema(email=_TEXT, usage=_LONG, quota=_LONG, timestamp=_TIME)
