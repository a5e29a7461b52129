"""Kafka source for device messages."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StreamSource(Protocol):
    """An input to a streaming job, such as a Kafka topic or a directory that receives files."""

    spark: SparkSession

    def read_stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame."""


def as_messages(records: DataFrame) -> DataFrame:
    """Project records from Spark's Kafka source onto ``schemas.MESSAGE``."""
    return records.select(
        F.col("offset").alias("offset_no"),
        F.col("partition").cast("long").alias("partition_no"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of device messages. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    topic: str
    starting_offsets: str = "latest"
    records_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # Data loss on the broker must not stop metering of the remaining records.
            "failOnDataLoss": "false",
            # Split high-volume topic partitions across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def read_stream(self) -> DataFrame:
        return as_messages(
            self.spark.readStream.format("kafka").options(**self.options()).load()
        )
