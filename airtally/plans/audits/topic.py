"""Audits of the message topic: parsed records, offset gaps and payload schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.nulls import all_not_null
from airtally.functions.payload import json_type, blank_payload_values
from airtally.operators.parse import with_event_fields, with_json_object
from airtally.operators.sequence import with_previous_row
from airtally.sources.dataset import Dataset

# A topic has few partitions, so sort each in blocks of 2**14 offsets to increase parallelism.
OFFSET_BLOCK_BITS = 14


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the arrival times of the records on either side."""
    records = messages.select("partition_no", "offset_no", "received_at")
    previous_offset = F.col("previous.offset_no")
    current_offset = F.col("offset_no")
    return (
        with_previous_row(
            records,
            "partition_no",
            ["offset_no"],
            F.shiftright("offset_no", OFFSET_BLOCK_BITS),
        )
        .filter(current_offset - previous_offset > 1)
        .select(
            "partition_no",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing"),
            F.col("previous.received_at").alias("received_before"),
            F.col("received_at").alias("received_after"),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count parseable payloads by top-level field name and JSON type, with first and last arrival times."""
    # Group payloads in the standard layout first, so each template is parsed once rather than per message.
    payload_templates = messages.groupBy(
        blank_payload_values("value").alias("value")
    ).agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return (
        with_json_object(
            payload_templates, F.col("value"), "map<string, variant>", long_number="0"
        )
        .select("*", F.explode_outer("payload").alias("field", "content"))
        .filter(all_not_null("field"))
        .groupBy("field", json_type("content").alias("kind"))
        .agg(
            F.col("field").isin(schemas.EVENT.names).alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded message into a typed usage event, keeping its partition and offset for traceability."""
    messages = Dataset(spark, data_dir).device_messages.read()
    return with_event_fields(messages).select(
        "partition_no", "offset_no", *schemas.EVENT.names
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per range of missing offsets in a topic partition.

    The streaming jobs do not fail when the broker loses records, so this audit is where such data loss shows up.
    """
    return find_offset_gaps(Dataset(spark, data_dir).device_messages.read())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payload field and JSON type, with its count and when it was first and last seen.

    This detects schema drift, such as new firmware renaming a field or quoting a number, for which the parser
    silently returns nulls.
    """
    return profile_payload_fields(Dataset(spark, data_dir).device_messages.read())
