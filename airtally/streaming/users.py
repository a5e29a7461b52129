"""Streaming jobs for user-level tables: enriched events, quota alerts and each user's latest state."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions.clock import hour_partition_columns
from airtally.functions.nulls import coalesce_zero, all_not_null, sum_or_zero
from airtally.operators.parse import parse_events, with_event_fields
from airtally.operators.usage import compute_hourly_usage, with_quota
from airtally.operators.users import enrich_events
from airtally.plans.users.loading import insert_new_users
from airtally.schemas import HOUR_COLUMNS
from airtally.sources.dataset import Dataset
from airtally.sources.lake import count_events_per_hour
from airtally.sources.topic import StreamSource
from airtally.streaming.replay import ReplaySource
from airtally.streaming.runner import StreamOptions, run, running
from airtally.tables.growing import AppendableTable
from airtally.tables.parquet import UpsertTable, PartitionedTable
from airtally.tables.roles import Dimension
from airtally.tables.scratch import cached, new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse

_POSITION_COLUMNS = ("partition_no", "offset_no")
_ENRICHED_SCHEMA = StructType(
    [
        *(schemas.MESSAGE[name] for name in _POSITION_COLUMNS),
        *schemas.EVENT,
        *schemas.USER[1:],
    ]
)
_ALERT_KEY = ("id", "hour_start")
_USAGE_SCHEMA = (
    StructType().add("id", "string").add("hour_start", "timestamp").add("usage", "long")
)
_USAGE_SUM_SCHEMA = StructType([*_USAGE_SCHEMA]).add("batch", "long")
_ALERT_SCHEMA = StructType([*_USAGE_SCHEMA, schemas.USER["quota"]])


def enriched_table(spark: SparkSession, storage: str) -> AppendableTable:
    """Return the enriched messages table under ``storage``, partitioned by hour like the lake."""
    return AppendableTable(
        spark,
        f"{storage}/enriched",
        schemas.with_hour_columns(_ENRICHED_SCHEMA),
        HOUR_COLUMNS,
    )


def enrichment_writer(
    source: StreamSource, users: Dimension, storage: str
) -> DataStreamWriter:
    """Return a stream writer that joins each micro-batch to the current snapshot of the user table."""
    events = with_event_fields(source.read_stream()).select(
        *_POSITION_COLUMNS, *schemas.EVENT.names
    )
    table = enriched_table(events.sparkSession, storage)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            table.append_batch(
                enrich_events(parsed_df, users.read()).withColumns(
                    hour_partition_columns("timestamp")
                ),
                batch_id,
            )

    return events.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{storage}/enriched_checkpoint"
    )


def _merge_batch_sums(
    existing_df: DataFrame, delta_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's usage to the stored sums. Sums already tagged with ``batch_id`` are unchanged, for idempotency."""
    usage = coalesce_zero("usage") + F.when(F.col("batch") == batch_id, 0).otherwise(
        coalesce_zero("added")
    )
    merged_df = existing_df.join(delta_df, list(_ALERT_KEY), "full")
    return merged_df.withColumns(
        {
            "usage": usage,
            "batch": F.lit(batch_id).cast("long"),
            **hour_partition_columns("hour_start"),
        }
    )


def run_quota_alerts(
    source: StreamSource, users: Dimension, storage: str, options: StreamOptions
) -> DataFrame:
    """Maintain and return ``<storage>/quota_alerts``, the table of user-hours that are currently over quota.

    An alert is written by the micro-batch that exceeds the quota. Later batches update it, or delete it if refunds
    bring usage back within quota. Sums and alerts are partitioned by hour and the query is stateless, so late events
    are never dropped, and each batch reads and writes only the affected partitions.
    """
    sums_table = AppendableTable(
        source.spark,
        f"{storage}/quota_usage",
        schemas.with_hour_columns(_USAGE_SUM_SCHEMA),
        HOUR_COLUMNS,
    )
    alerts_table = PartitionedTable(
        source.spark,
        f"{storage}/quota_alerts",
        schemas.with_hour_columns(_ALERT_SCHEMA),
        HOUR_COLUMNS,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            compute_hourly_usage(batch_df).withColumnRenamed("usage", "added")
        ) as delta_df:
            partitions = {
                hour.folder
                for hour in count_events_per_hour(
                    delta_df.withColumnRenamed("hour_start", "timestamp")
                )
            }
            sums_table.rewrite(
                partitions,
                lambda df: _merge_batch_sums(df, delta_df, batch_id),
                row_change=None,
            )
        alerts_table.replace(
            with_quota(sums_table.read(partitions), users.read()).filter(
                "usage > quota"
            ),
            partitions,
        )

    writer = (
        parse_events(source.read_stream())
        .select("timestamp", "id", "bytes")
        .writeStream.foreachBatch(write_batch)
    )
    run(
        source.spark,
        options,
        writer.option("checkpointLocation", f"{storage}/quota_alerts_checkpoint"),
    )
    return alerts_table.read().select(*_ALERT_SCHEMA.names)


def compute_user_states(messages: DataFrame) -> DataFrame:
    """Compute each user's first and last event time, latest antenna and app, and cumulative usage.

    The latest event is chosen by event time, with ties broken by topic partition and offset, so the result is
    independent of arrival order.
    """
    latest_event = F.max(F.struct("timestamp", *_POSITION_COLUMNS, "antenna_id", "app"))
    return (
        with_event_fields(messages)
        .filter(all_not_null("timestamp", "id"))
        .groupBy("id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            latest_event["timestamp"].alias("last_seen"),
            latest_event["antenna_id"].alias("last_antenna_id"),
            latest_event["app"].alias("last_app"),
            F.count("*").alias("events"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )


def run_user_state(
    source: StreamSource, storage: str, options: StreamOptions
) -> DataFrame:
    """Upsert the users updated by each micro-batch into ``<storage>/user_state``, and return that table."""
    states = compute_user_states(source.read_stream())
    table = UpsertTable(
        states.sparkSession, f"{storage}/user_state", states.schema, ["id"]
    )
    writer = states.writeStream.outputMode("update").foreachBatch(table.upsert)
    run(
        states.sparkSession,
        options,
        writer.option("checkpointLocation", f"{storage}/user_state_checkpoint"),
    )
    return table.read()


def stream_user_refresh(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2024, 3, 5, 6, tzinfo=UTC),
) -> DataFrame:
    """Enrich the recorded messages, loading the pending users at ``loaded_at`` without restarting the query."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "user-refresh")
    users = FolderWarehouse(spark, storage).users()
    users.replace(dataset.user_metadata.read())
    replay = ReplaySource(dataset.device_messages, [loaded_at])
    options = StreamOptions.backlog(dataset.device_messages).without_end()
    with running(spark, options, enrichment_writer(replay, users, storage)) as (query,):
        for chunk_number in replay.deliveries():
            query.processAllAvailable()
            if chunk_number == 1:
                insert_new_users(dataset.user_loads.read(), users)
    return enriched_table(spark, storage).read().drop(*HOUR_COLUMNS)


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the recorded stream for users over their hourly quota, and return the final alerts."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "quota-alerts")
    return run_quota_alerts(
        dataset.device_messages,
        dataset.user_metadata,
        storage,
        StreamOptions.backlog(dataset.device_messages),
    )


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per-user state over the recorded stream, and return the final table."""
    source = Dataset(spark, data_dir).device_messages
    return run_user_state(
        source, new_scratch_dir(spark, "user-state"), StreamOptions.backlog(source)
    )
