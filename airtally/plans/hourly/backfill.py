"""Backfill missing hourly reports and recompute stored ones, processing many hours at once."""

import logging
from collections.abc import Collection, Iterator, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.hours import Hour, in_hours
from airtally.plans.hourly.census import HourlyEventStats
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import Dataset
from airtally.sources.lake import (
    EventLake,
    EventSource,
    TimestampedEventSource,
    count_events_per_hour,
)
from airtally.streaming.runner import StreamOptions
from airtally.streaming.usage import run_archive
from airtally.tables.roles import SourceCounts
from airtally.tables.scratch import new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse

log = logging.getLogger(__name__)

EVENTS_PER_BATCH = 20_000_000_000

Part = TypeVar("Part", Hour, str)


def batch_by_size(
    partition_sizes: Mapping[Part, int], target_size: int
) -> Iterator[list[Part]]:
    """Yield batches of partitions in sorted order, closing each batch once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for partition in sorted(partition_sizes):
        batch.append(partition)
        batch_size += partition_sizes[partition]
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def needs_refresh(
    hour: Hour, current_counts: SourceCounts, stored_counts: SourceCounts | None
) -> bool:
    """Return whether an hour is missing or stale. An hour that lost events keeps its totals until ``recompute``."""
    if stored_counts and current_counts.events < stored_counts.events:
        log.warning(
            "%s has %d of the %d events it was reported from, and stays",
            hour,
            current_counts.events,
            stored_counts.events,
        )
        return False
    return current_counts != stored_counts


def _find_stale_hours(
    stats: HourlyEventStats, hours: Collection[Hour], tables: ReportTables
) -> set[Hour]:
    stored_counts = tables.bases(hours)
    return {
        hour
        for hour, counts in stats.bases(hours).items()
        if needs_refresh(hour, counts, stored_counts.get(hour))
    }


def _write_reports(
    stats: HourlyEventStats,
    hours_to_write: Collection[Hour],
    lake: EventSource,
    users: DataFrame,
    tables: ReportTables,
    events_per_batch: int,
) -> None:
    for hours in batch_by_size(
        {hour: stats.timed[hour] for hour in hours_to_write}, events_per_batch
    ):
        tables.report(stats.events(lake, hours), users, stats.bases(hours))
        log.info("stored %d hours from %s to %s", len(hours), hours[0], hours[-1])


def backfill(
    lake: EventSource,
    users: DataFrame,
    tables: ReportTables,
    events_per_step: int = EVENTS_PER_BATCH,
    before: Hour | None = None,
) -> None:
    """Write reports for every hour that is missing or has new events, optionally only those ``before`` an hour.

    Events are assigned to hours by event time, regardless of partition. Hours are processed in batches of about
    ``events_per_step`` events, which keeps the cluster utilized and limits the work lost on failure to one batch.
    """
    stats = HourlyEventStats.of(lake.read())
    hours = {hour for hour in stats.hours() if before is None or hour < before}
    _write_reports(
        stats,
        _find_stale_hours(stats, hours, tables),
        lake,
        users,
        tables,
        events_per_step,
    )


def recompute(
    hours: Collection[Hour],
    lake: EventSource,
    users: DataFrame,
    tables: ReportTables,
    counted: HourlyEventStats | None = None,
) -> None:
    """Overwrite the reports for the given hours using the current lake and user table.

    Only these hours' partitions are read, unless they are known to be affected by mispartitioned events. In that
    case the whole lake is scanned and the other affected hours are also refreshed, to avoid double counting.

    Pass fresh statistics for the whole lake as ``counted`` to avoid counting the events again.
    """
    if not hours:
        return
    stats = counted.within(hours) if counted else HourlyEventStats.of(lake.read(hours))
    if stats.hours_with_misfiled_events() or any(
        counts.misfiled for counts in tables.bases(hours).values()
    ):
        stats = counted or HourlyEventStats.of(lake.read())
    hours_to_write = {
        *hours,
        *_find_stale_hours(stats, stats.hours_with_misfiled_events(), tables),
    }
    _write_reports(stats, hours_to_write, lake, users, tables, EVENTS_PER_BATCH)


def hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals per antenna, email and app for every hour in the lake, and return the table.

    Use this to populate a new or lost metric table without running the job once per hour.
    """
    dataset = Dataset(spark, data_dir)
    tables = ReportTables.named(
        FolderWarehouse(spark, new_scratch_dir(spark, "backfill")), over_quota=None
    )
    backfill(
        TimestampedEventSource(dataset.usage_events.read()),
        dataset.user_metadata.read(),
        tables,
    )
    return tables.totals.read()


def over_quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the over-quota table for the whole lake, listing the users to notify for each hour."""
    dataset = Dataset(spark, data_dir)
    tables = ReportTables.named(
        FolderWarehouse(spark, new_scratch_dir(spark, "over-quota")), totals=None
    )
    backfill(
        TimestampedEventSource(dataset.usage_events.read()),
        dataset.user_metadata.read(),
        tables,
    )
    return tables.over_quota.read()


def topic_to_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a lake, backfill the reports for every hour, and return both report tables."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "topic-to-hourly")
    tables = ReportTables.named(FolderWarehouse(spark, storage))
    run_archive(
        dataset.device_messages, storage, StreamOptions.backlog(dataset.device_messages)
    )
    backfill(EventLake(spark, storage), dataset.user_metadata.read(), tables)
    return tables.read()


def late_hours_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's hourly totals, archive the messages, and recompute only the hours they affect.

    Returns the updated table, with the affected hours flagged in ``recomputed``.
    """
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "late-hours")
    tables = ReportTables.named(FolderWarehouse(spark, storage), over_quota=None)
    existing_events = dataset.usage_events.read()
    users = dataset.user_metadata.read()
    backfill(TimestampedEventSource(existing_events), users, tables)

    run_archive(
        dataset.device_messages, storage, StreamOptions.backlog(dataset.device_messages)
    )
    new_events = EventLake(spark, storage).read()
    affected_hours = count_events_per_hour(new_events).keys()
    recompute(
        affected_hours,
        TimestampedEventSource(existing_events.unionByName(new_events)),
        users,
        tables,
    )
    return tables.totals.read().withColumn(
        "recomputed", in_hours("timestamp", affected_hours)
    )
