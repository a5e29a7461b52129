"""The hourly job: compute byte totals per antenna, email and app for one lake partition, and find users over quota."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.operators.users import count_user_rows
from airtally.plans.hourly.backfill import needs_refresh, recompute
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake, EventSource, PartitionedEventSource
from airtally.streaming.replay import ReplaySource
from airtally.streaming.runner import StreamOptions
from airtally.streaming.usage import run_archive
from airtally.tables.parquet import (
    PartitionedTable,
    publish_version,
    write_concurrently,
)
from airtally.tables.roles import SourceCounts
from airtally.tables.scratch import materialize, new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse

log = logging.getLogger(__name__)


def report_repeated_users(users: DataFrame, storage: str) -> DataFrame:
    """List the ids that are stored more than once in ``<storage>/repeated_users``, and warn of them."""
    path = f"{storage}/repeated_users"
    duplicate_users = publish_version(
        count_user_rows(users).filter(F.col("copies") > 1), path
    )
    if count := duplicate_users.count():
        log.warning("%d user ids are stored more than once; see %s", count, path)
    return duplicate_users


def history(spark: SparkSession, storage: str) -> PartitionedTable:
    """Return the table of raw events that the hourly job maintains in ``<storage>/historical``."""
    return PartitionedTable(
        spark, f"{storage}/historical", schemas.LAKE_EVENT, schemas.HOUR_COLUMNS
    )


def run_hour(
    hour: Hour,
    storage: str,
    users: DataFrame,
    tables: ReportTables,
    keep_history: bool = False,
    lake: EventSource | None = None,
) -> None:
    """Write the reports for one hour, unless they already exist and no new events have arrived.

    It is safe to run on an empty or incomplete hour, because the next run overwrites its rows. The hour is read
    once for all four reports, from ``lake`` if given or else from the lake in ``storage``. With ``keep_history``,
    its raw events also overwrite that hour's partition, and no other, in the historical table.
    """
    spark = users.sparkSession
    lake = lake or EventLake(spark, storage)
    events = lake.read([hour])
    current_counts = SourceCounts(events.count())
    stored_counts = tables.bases([hour]).get(hour)
    writes = (
        [partial(history(spark, storage).replace, events, [hour.folder])]
        if keep_history
        else []
    )
    if stored_counts and not needs_refresh(
        hour, current_counts, SourceCounts(stored_counts.events)
    ):
        log.info("%s has no new events", hour)
    elif stored_counts and stored_counts.misfiled:
        # A backfill assigned this hour's events by event time; reading only its partition would undo that.
        writes.append(partial(recompute, [hour], lake, users, tables))
    else:
        writes.append(
            partial(
                tables.lacking({hour: current_counts}).report,
                events,
                users,
                {hour: current_counts},
            )
        )
        writes.append(partial(report_repeated_users, users, storage))
    write_concurrently(spark, *writes)


def hourly_batch_job(
    spark: SparkSession, data_dir: str, hour: str = "2024-02-29T19:00:00Z"
) -> DataFrame:
    """Run the hourly job for one hour of the lake, and return both report tables."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "hourly")
    tables = ReportTables.named(FolderWarehouse(spark, storage))
    lake = PartitionedEventSource(dataset.usage_events.read())
    run_hour(Hour.parse(hour), storage, dataset.user_metadata.read(), tables, lake=lake)
    return tables.read()


def hourly_history_job(
    spark: SparkSession,
    data_dir: str,
    hours: Collection[str] = (
        "2024-02-29T23:00:00Z",
        "2024-03-01T01:30:00+01:00",
        "2024-02-29T23:00:00Z",
    ),
) -> DataFrame:
    """Run the hourly job with history enabled for each hour in turn, and return the historical table."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "hourly-history")
    tables = ReportTables.named(FolderWarehouse(spark, storage))
    lake = PartitionedEventSource(dataset.usage_events.read())
    users = dataset.user_metadata.read()
    for hour in hours:
        run_hour(Hour.parse(hour), storage, users, tables, keep_history=True, lake=lake)
    return history(spark, storage).read()


def growing_lake_hour_job(
    spark: SparkSession,
    data_dir: str,
    hours: Collection[str] = (
        "2024-03-05T07:00:00Z",
        "2024-03-05T08:00:00Z",
        "2024-03-05T09:00:00Z",
    ),
    first_run_at: datetime = datetime(2024, 3, 5, 8, 30, tzinfo=UTC),
) -> DataFrame:
    """Run the hourly job on a stream-written lake, first on partial data and again once all messages are archived.

    Returns a snapshot of both report tables after each ``delivery`` of messages.
    """
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "growing-lake")
    tables = ReportTables.named(FolderWarehouse(spark, storage))
    users = dataset.user_metadata.read()
    replay = ReplaySource(dataset.device_messages, [first_run_at])
    stream_options = StreamOptions.backlog(dataset.device_messages)
    snapshots = []
    for delivery in replay.deliveries():
        run_archive(replay, storage, stream_options)
        for hour in hours:
            run_hour(Hour.parse(hour), storage, users, tables)
        snapshots.append(
            materialize(
                tables.read().select(F.lit(delivery).alias("delivery"), "*"),
                "stored-reports",
            )
        )
    return snapshots[0].union(snapshots[1])
