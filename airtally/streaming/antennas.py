"""Streaming antenna metrics: connected devices, throughput, and bytes per device."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.nulls import coalesce_zero, all_not_null, sum_or_zero
from airtally.operators.lookup import lookup_join
from airtally.operators.parse import parse_events
from airtally.operators.readings import (
    filter_device_counts,
    device_count_aggregates,
    count_antenna_location_rows,
    filter_valid_device_counts,
)
from airtally.operators.skew import HotKeys
from airtally.operators.totals import LIVE_WINDOW
from airtally.sources.dataset import Dataset
from airtally.sources.topic import StreamSource
from airtally.streaming.runner import StreamOptions, run, run_with_dimension
from airtally.streaming.windows import aggregate_by_window, with_watermark
from airtally.tables.roles import Dimension
from airtally.tables.scratch import new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse, Warehouse

LOAD_WINDOW = timedelta(minutes=15)


def _antenna_traffic(events: DataFrame) -> DataFrame:
    valid_events = events.filter(all_not_null("timestamp", "antenna_id"))
    return with_watermark(
        valid_events.select(
            "timestamp", "antenna_id", coalesce_zero("bytes").alias("bytes")
        )
    )


def live_devices_by_location(
    readings: StreamSource, antennas: DataFrame, hot_keys: HotKeys = None
) -> DataFrame:
    """Compute the average, maximum and minimum device count per location and five-minute window."""
    device_counts = filter_device_counts(readings.read_stream())
    locations = count_antenna_location_rows(antennas)
    enriched = lookup_join(device_counts, locations, "antenna_id", hot_keys=hot_keys)
    aggregates = device_count_aggregates(
        "value", F.isnotnull("value").cast("int"), "value", "value"
    )
    windows = aggregate_by_window(
        with_watermark(enriched), LIVE_WINDOW, ["location"], *aggregates
    )
    return windows.withColumnRenamed("window_start", "date")


def sliding_antenna_load(events: DataFrame) -> DataFrame:
    """Compute each antenna's throughput over a fifteen-minute window that slides every five minutes."""
    aggregates = F.count("*").alias("events"), sum_or_zero("bytes").alias("total_bytes")
    windows = aggregate_by_window(
        _antenna_traffic(events),
        LOAD_WINDOW,
        ["antenna_id"],
        *aggregates,
        every=LIVE_WINDOW,
    )
    return windows.withColumn(
        "bytes_per_second", F.col("total_bytes") / LOAD_WINDOW.total_seconds()
    )


def bytes_per_device(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute bytes per connected device for each antenna and fifteen-minute window with both traffic and readings.

    The streams are unioned and aggregated to avoid a stream-stream join, so the state is one row per open
    window and antenna. A window closes once the slower stream's watermark has passed it.
    """
    device_counts = with_watermark(filter_valid_device_counts(readings))
    unioned = _antenna_traffic(events).unionByName(
        device_counts, allowMissingColumns=True
    )
    aggregates = F.sum("bytes").alias("total_bytes"), F.avg("value").alias(
        "avg_devices"
    )
    return (
        aggregate_by_window(unioned, LOAD_WINDOW, ["antenna_id"], *aggregates)
        .filter(all_not_null("total_bytes", "avg_devices"))
        .withColumn("bytes_per_device", F.try_divide("total_bytes", "avg_devices"))
    )


def run_window_sink(
    windows: DataFrame,
    warehouse: Warehouse,
    name: str,
    storage: str,
    options: StreamOptions,
) -> DataFrame:
    """Append each closed window to the named table exactly once, even across restarts, and return the table."""
    table = warehouse.windows(name, windows.schema)
    run(
        windows.sparkSession,
        options,
        table.writer(windows, f"{storage}/{name}_checkpoint"),
    )
    return table.read()


def run_devices_by_location(
    readings: StreamSource,
    antennas: Dimension,
    warehouse: Warehouse,
    name: str,
    storage: str,
    options: StreamOptions,
) -> DataFrame:
    """Like ``run_window_sink`` for ``live_devices_by_location``, but picks up new antennas while the job runs."""
    table = warehouse.windows(
        name, live_devices_by_location(readings, antennas.read()).schema
    )

    def build_writers(hot_keys: HotKeys) -> list[DataStreamWriter]:
        windows = live_devices_by_location(readings, antennas.read(), hot_keys)
        return [table.writer(windows, f"{storage}/{name}_checkpoint")]

    run_with_dimension(readings.spark, options, antennas, build_writers)
    return table.read()


def _collect_closed_windows(
    windows: DataFrame, name: str, options: StreamOptions
) -> DataFrame:
    storage = new_scratch_dir(windows.sparkSession, name)
    return run_window_sink(
        windows, FolderWarehouse(windows.sparkSession, storage), name, storage, options
    )


def stream_devices_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded readings, and return device counts per location for the closed five-minute windows."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "devices-by-location")
    warehouse = FolderWarehouse(spark, storage)
    options = StreamOptions.backlog(dataset.antenna_readings)
    return run_devices_by_location(
        dataset.antenna_readings,
        dataset.antenna_metadata,
        warehouse,
        "devices",
        storage,
        options,
    )


def stream_sliding_antenna_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded messages, and return antenna throughput for the closed sliding windows."""
    messages = Dataset(spark, data_dir).device_messages
    windows = sliding_antenna_load(parse_events(messages.read_stream()))
    return _collect_closed_windows(
        windows, "antenna_load", StreamOptions.backlog(messages)
    )


def stream_bytes_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded messages and readings together, and return bytes per device for the closed windows."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.device_messages
    readings = dataset.antenna_readings
    windows = bytes_per_device(
        parse_events(messages.read_stream()), readings.read_stream()
    )
    return _collect_closed_windows(
        windows, "bytes_per_device", StreamOptions.backlog(messages, readings)
    )
