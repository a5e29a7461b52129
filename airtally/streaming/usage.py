"""Streaming job that archives all device messages and stores five-minute byte totals for known users."""

from collections.abc import Collection, Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally import schemas
from airtally.functions.hours import Hour, in_hours
from airtally.operators.parse import parse_events
from airtally.operators.skew import HotKeys
from airtally.operators.totals import (
    ALL_METRICS,
    ANTENNA_BYTES,
    APP_BYTES,
    LIVE_WINDOW,
    explode_by_metric,
)
from airtally.operators.users import match_users
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake, EventSource
from airtally.sources.topic import StreamSource
from airtally.streaming.replay import ReplaySource
from airtally.streaming.runner import StreamOptions, run, run_with_dimension, running
from airtally.streaming.windows import aggregate_by_window, with_watermark
from airtally.tables.roles import Dimension, WindowTable
from airtally.tables.scratch import materialize, new_scratch_dir
from airtally.tables.warehouse import LIVE_TABLE, FolderWarehouse


def live_totals(
    events: DataFrame,
    users: DataFrame,
    metrics: Collection[str] = ALL_METRICS,
    hot_keys: HotKeys = None,
) -> DataFrame:
    """Aggregate metrics by five-minute window. In streaming mode, each window is emitted when it closes.

    An event is counted once per matching user row. Events from unknown users are excluded and do not advance
    the watermark.
    """
    metric_df = explode_by_metric(
        with_watermark(match_users(events, users, hot_keys=hot_keys)), metrics
    )
    totals = aggregate_by_window(
        metric_df, LIVE_WINDOW, ["type", "id"], F.expr("sum(bytes * copies) AS value")
    )
    return totals.selectExpr("window_start AS timestamp", "id", "value", "type")


def build_streaming_totals(
    source: StreamSource,
    users: Dimension,
    metrics: Collection[str] = ALL_METRICS,
    hot_keys: HotKeys = None,
) -> DataFrame:
    """Build a streaming DataFrame of five-minute totals from a message source."""
    return live_totals(
        parse_events(source.read_stream()), users.read(), metrics, hot_keys
    )


def _archive_writer(
    source: StreamSource, storage: str, pace: StreamOptions
) -> DataStreamWriter:
    return EventLake(source.spark, storage).writer(
        parse_events(source.read_stream()), pace.files_per_hour
    )


def run_archive(source: StreamSource, storage: str, pace: StreamOptions) -> None:
    """Stream all messages, including malformed ones, into the data lake under ``storage``."""
    run(source.spark, pace, _archive_writer(source, storage, pace))


def run_usage_stream(
    source: StreamSource,
    users: Dimension,
    table: WindowTable,
    storage: str,
    pace: StreamOptions,
    metrics: Collection[str] = ALL_METRICS,
    archive: bool = True,
) -> None:
    """Run concurrent queries that archive the messages and append closed windows to the table.

    Offsets and aggregation state are checkpointed under ``storage``, so a stopped job resumes without losing or
    duplicating rows. If either query fails, the job fails.
    """

    def build_writers(hot_keys: HotKeys) -> Iterator[DataStreamWriter]:
        if archive:
            yield _archive_writer(source, storage, pace)
        yield table.writer(
            build_streaming_totals(source, users, metrics, hot_keys),
            f"{storage}/totals_checkpoint",
        )

    run_with_dimension(source.spark, pace, users, build_writers)


def repair_live_totals(
    hours: Collection[Hour], lake: EventSource, users: DataFrame, table: WindowTable
) -> None:
    """Overwrite the stored windows for the given hours with totals recomputed from the lake, including late events.

    Windows after the latest stored window are skipped, because the stream would later append them as duplicates.
    """
    (latest_window_start,) = (
        table.read().agg(F.max(F.unix_seconds("timestamp"))).first()
    )
    totals = live_totals(lake.read(hours).filter(in_hours("timestamp", hours)), users)
    table.replace_windows(
        materialize(
            totals.filter(F.unix_seconds("timestamp") <= latest_window_start),
            "live-totals",
        ),
        hours,
    )


def _create_live_storage(spark: SparkSession) -> tuple[str, WindowTable]:
    storage = new_scratch_dir(spark, "usage-stream")
    return storage, FolderWarehouse(spark, storage).windows(LIVE_TABLE, schemas.METRIC)


def stream_usage_job(
    spark: SparkSession, data_dir: str, metrics: Collection[str] = ALL_METRICS
) -> DataFrame:
    """Run the streaming job over the recorded messages, and return the totals per antenna, user and app."""
    dataset, (storage, table) = Dataset(spark, data_dir), _create_live_storage(spark)
    options = StreamOptions.backlog(dataset.device_messages)
    run_usage_stream(
        dataset.device_messages, dataset.user_metadata, table, storage, options, metrics
    )
    return table.read()


def stream_antenna_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the recorded messages, storing and returning the antenna totals only."""
    return stream_usage_job(spark, data_dir, [ANTENNA_BYTES])


def stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded messages into a new data lake, and return its contents."""
    source = Dataset(spark, data_dir).device_messages
    storage = new_scratch_dir(spark, "archive")
    run_archive(source, storage, StreamOptions.backlog(source))
    return EventLake(spark, storage).read()


def stream_restart_job(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2024, 3, 5, 8, 2, 30, tzinfo=UTC),
) -> DataFrame:
    """Replay the messages, restarting the job at ``stop_at``. ``run_no`` identifies the run that wrote each row."""
    dataset, (storage, table) = Dataset(spark, data_dir), _create_live_storage(spark)
    replay = ReplaySource(dataset.device_messages, [stop_at])
    options = StreamOptions.backlog(dataset.device_messages)
    snapshots = []
    for _ in replay.deliveries():
        run_usage_stream(replay, dataset.user_metadata, table, storage, options)
        snapshots.append(table.read())
    # Windows close in event-time order, so the first run's last window is the boundary between the runs.
    first_run_end = snapshots[0].agg(F.max("timestamp")).scalar()
    return snapshots[1].withColumn(
        "run_no", F.when(F.col("timestamp") <= first_run_end, 1).otherwise(2)
    )


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = tuple(
        datetime(2024, 3, 5, hour, tzinfo=UTC) for hour in (3, 6, 9)
    ),
) -> DataFrame:
    """Replay the messages in chunks split at ``cuts``, and return app totals excluding late events for closed windows."""
    dataset, (storage, table) = Dataset(spark, data_dir), _create_live_storage(spark)
    replay = ReplaySource(dataset.device_messages, cuts)
    options = StreamOptions.backlog(dataset.device_messages).without_end()
    writer = table.writer(
        build_streaming_totals(replay, dataset.user_metadata, [APP_BYTES]),
        f"{storage}/totals_checkpoint",
    )
    with running(spark, options, writer) as (query,):
        for _ in replay.deliveries():
            query.processAllAvailable()
    return table.read()


def live_totals_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five-minute totals from the lake, including late events, as a repair would."""
    dataset = Dataset(spark, data_dir)
    return live_totals(dataset.usage_events.read(), dataset.user_metadata.read())
