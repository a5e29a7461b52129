"""Lake maintenance: compact the small files written by each archive batch and move old hours to the cold tier.

Both operations run in place and are safe to retry after any failure. Move hours to the cold tier only between
archive runs. Compaction may run concurrently with the archive job; if a late event then arrives for an hour being
compacted, one of the two jobs aborts without data loss.
"""

from collections.abc import Collection
from datetime import UTC, datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.hours import Hour, hour_range
from airtally.plans.hourly.backfill import batch_by_size
from airtally.schemas import HOUR_COLUMNS
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake
from airtally.streaming.replay import ReplaySource
from airtally.streaming.runner import StreamOptions
from airtally.streaming.usage import run_archive
from airtally.tables import files
from airtally.tables.growing import TARGET_FILE_BYTES
from airtally.tables.scratch import materialize, new_scratch_dir

# A rewrite stages a copy of its rows, so a large lake is compacted in batches of about this size.
_BYTES_PER_BATCH = 2**40


def _list_partition_stats(
    lake: EventLake, hours: Collection[Hour] | None, target_file_bytes: int
) -> DataFrame:
    """Finish any interrupted rewrite, then return ``files``, ``small_files`` and ``size`` for each partition."""
    lake.data.finish_rewrite()
    is_small = F.col("length") < target_file_bytes // 4
    return (
        lake.data.inventory(None if hours is None else {hour.folder for hour in hours})
        .groupBy("folder")
        .agg(
            F.count_if(is_small).alias("small_files"),
            F.count("*").alias("files"),
            F.sum("length").alias("size"),
        )
    )


def _parse_hour_partition(path_col: str) -> Column:
    """Parse a column of partition paths into a struct of the hour partition columns."""
    partition_values = F.str_to_map(path_col, F.lit("/"), F.lit("="))
    return F.struct(
        *(partition_values[name].try_cast("int").alias(name) for name in HOUR_COLUMNS)
    )


def compact(
    lake: EventLake,
    hours: Collection[Hour] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    listed: DataFrame | None = None,
) -> None:
    """Compact partitions that have multiple files under a quarter of the target size, optionally only in ``hours``.

    Pass fresh partition statistics for the same hours and target size as ``listed`` to skip the file listing.
    """
    if listed is None:
        listed = _list_partition_stats(lake, hours, target_file_bytes)
    fragmented_partitions = listed.filter("small_files > 1").collect()
    target_file_counts = {
        row.folder: min(ceil(row.size / target_file_bytes), row.files - 1)
        for row in fragmented_partitions
    }
    for batch in batch_by_size(
        {row.folder: row.size for row in fragmented_partitions}, _BYTES_PER_BATCH
    ):
        lake.data.merge_files(
            {partition: target_file_counts[partition] for partition in batch}
        )


def move_to_cold_tier(lake: EventLake, cutoff: Hour) -> None:
    """Move partitions before ``cutoff`` to the cold tier. Files are renamed, so each is always in exactly one tier."""
    for tier in lake.tiers():
        tier.finish_rewrite()
    for partition in lake.data.folders():
        hour = Hour.of_folder(partition)
        if hour is not None and hour < cutoff:
            files.move_folder(
                lake.spark,
                f"{lake.data.path}/{partition}",
                f"{lake.cold.path}/{partition}",
            )


def run_maintenance(
    spark: SparkSession, storage: str, cutoff: Hour, hours: Collection[Hour] | None
) -> None:
    """Move partitions before ``cutoff`` to the cold tier, then compact the given hours."""
    lake = EventLake(spark, storage)
    move_to_cold_tier(lake, cutoff)
    compact(lake, hours)


def compact_and_report(
    lake: EventLake, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the lake, and return each partition's resulting row statistics and its file counts before and after."""
    partition_stats = materialize(
        _list_partition_stats(lake, None, target_file_bytes), "lake-files"
    )
    stats_before = partition_stats.groupBy(
        _parse_hour_partition("folder").alias("folder")
    ).agg(F.sum("files").alias("files_before"))
    compact(lake, target_file_bytes=target_file_bytes, listed=partition_stats)
    events = lake.data.read().withColumn("file", F.input_file_name())
    stats_after = events.groupBy(F.struct(*HOUR_COLUMNS).alias("folder")).agg(
        F.count("*").alias("events"),
        F.sum("bytes").alias("total_bytes"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("file").alias("files_after"),
    )
    return stats_after.join(stats_before, "folder").select(
        "folder.*", *stats_after.columns[1:-1], "files_before", "files_after"
    )


def lake_upkeep_job(
    spark: SparkSession,
    data_dir: str,
    upkeep_at: datetime = datetime(2024, 3, 5, 8, 30, tzinfo=UTC),
) -> DataFrame:
    """Archive the messages with a pause for maintenance, and return the events in both storage tiers.

    At ``upkeep_at``, earlier days move to the cold tier and that day's completed hours are compacted. Late events
    for either set of hours are still written to ``data`` afterwards.
    """
    messages = Dataset(spark, data_dir).device_messages
    storage = new_scratch_dir(spark, "upkeep")
    replay = ReplaySource(messages, [upkeep_at])
    stream_options = StreamOptions.backlog(messages)
    lake = EventLake(spark, storage)
    current_hour = Hour.parse(upkeep_at.isoformat())
    midnight = Hour.of(*current_hour.fields[:3], 0)
    for delivery in replay.deliveries():
        run_archive(replay, storage, stream_options)
        if delivery == 1:
            run_maintenance(
                spark, storage, midnight, hour_range(midnight, current_hour)[:-1]
            )
    hot_events = lake.data.read()
    cold_events = lake.cold.read()
    return hot_events.selectExpr("'data' AS folder", "*").union(
        cold_events.selectExpr("'cold' AS folder", "*")
    )
