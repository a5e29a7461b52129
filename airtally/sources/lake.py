"""The event lake: raw usage events partitioned by year, month, day and hour, readable by any Parquet reader.

Storage directory layout::

    data/          events appended by the archive stream
    cold/          hour partitions moved to the cold tier by maintenance, in the same layout
    checkpoint/    the archive stream's checkpoint
    data_staging/  uncommitted writes
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally import schemas
from airtally.functions.clock import HOUR, hour_partition_columns, time_bucket
from airtally.functions.hours import Hour, in_hour_partitions, in_hours
from airtally.functions.nulls import all_not_null
from airtally.schemas import HOUR_COLUMNS
from airtally.tables import files
from airtally.tables.growing import AppendableTable


class EventSource(Protocol):
    """A source of events that can be read by hour partition."""

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        """Read the events in the given hour partitions, or all events, including the partition columns."""


def count_events_per_hour(events: DataFrame) -> dict[Hour, int]:
    """Return the number of events in each event-time hour."""
    counts = (
        events.filter(all_not_null("timestamp"))
        .groupBy(time_bucket("timestamp", HOUR))
        .count()
    )
    return {Hour(epoch_hour): count for epoch_hour, count in counts.collect()}


def partition_by_hour(
    events: DataFrame, files_per_hour: int | None = None
) -> DataFrame:
    """Add hour partition columns derived from the timestamp, so the events can be written to a lake.

    Each task writes one file per hour in its data, which produces too many files on a large cluster.
    ``files_per_hour`` caps the file count at the cost of a shuffle.
    """
    df = events.select(*schemas.EVENT.names).withColumns(
        hour_partition_columns("timestamp")
    )
    return df if files_per_hour is None else df.repartition(files_per_hour)


@dataclass(frozen=True)
class PartitionedEventSource:
    """A lake export whose year, month, day and hour columns determine each row's partition."""

    events: DataFrame

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        return (
            self.events
            if hours is None
            else self.events.filter(in_hour_partitions(hours))
        )


@dataclass(frozen=True)
class TimestampedEventSource:
    """Events from any source, with the hour partition derived from the timestamp."""

    events: DataFrame

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        filtered = (
            self.events
            if hours is None
            else self.events.filter(in_hours("timestamp", hours))
        )
        return filtered.withColumns(hour_partition_columns("timestamp"))


class EventLake:
    """The lake in a storage directory. Reports read both tiers, so moving an hour to the cold tier changes no totals."""

    def __init__(self, spark: SparkSession, storage: str) -> None:
        self.spark = spark
        self.checkpoint = f"{storage}/checkpoint"
        self.data = AppendableTable(
            spark, f"{storage}/data", schemas.LAKE_EVENT, HOUR_COLUMNS
        )
        self.cold = AppendableTable(
            spark, f"{storage}/cold", schemas.LAKE_EVENT, HOUR_COLUMNS
        )

    def writer(
        self, events: DataFrame, files_per_hour: int | None = None
    ) -> DataStreamWriter:
        """Return an exactly-once stream writer for the events. See ``partition_by_hour`` for ``files_per_hour``."""
        return self.data.writer(
            partition_by_hour(events, files_per_hour), self.checkpoint
        )

    def append(self, partitioned_events: DataFrame) -> None:
        """Append events that already have hour partition columns, clustered by user for better compression."""
        self.data.append(partitioned_events, "id", "timestamp")

    def tiers(self) -> list[AppendableTable]:
        """Return the hot tier, plus the cold tier if it exists."""
        return (
            [self.data, self.cold]
            if files.exists(self.spark, self.cold.path)
            else [self.data]
        )

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        partitions = None if hours is None else {hour.folder for hour in hours}
        hot_df, *cold_dfs = (tier.read(partitions) for tier in self.tiers())
        return hot_df.unionByName(*cold_dfs) if cold_dfs else hot_df

    def hours_written_since(self, since: Hour) -> set[Hour]:
        """Return the event-time hours found in hot-tier files modified at or after the start of ``since``."""
        if not files.exists(self.spark, self.data.path):
            return set()
        return set(
            count_events_per_hour(
                self.data.read().filter(
                    F.col("_metadata.file_modification_time") >= since.start
                )
            )
        )
