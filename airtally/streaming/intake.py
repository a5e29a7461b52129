"""Message stream ingestion: quarantines invalid messages and deduplicates redelivered ones."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from airtally import schemas
from airtally.functions.clock import (
    HOUR,
    hour_partition_columns,
    interval,
    to_micros,
    time_bucket,
)
from airtally.functions.hours import Hour
from airtally.functions.nulls import all_not_null
from airtally.operators.parse import with_event_fields
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake, partition_by_hour
from airtally.sources.topic import StreamSource
from airtally.streaming.runner import StreamOptions, run
from airtally.tables.growing import AppendableTable
from airtally.tables.parquet import VersionStore, read_folder
from airtally.tables.scratch import cached, new_scratch_dir

# How long an event stays in the deduplication state. It may be decreased when resuming a stream, but not increased.
DEDUP_STATE_TTL = timedelta(hours=4)

_POSITION_COLUMNS = ["partition_no", "offset_no"]
_REASON_FIELD = StructField("reason", StringType())
_REPLAY_RESULT_SCHEMA = StructType(
    [
        *(schemas.MESSAGE[name] for name in _POSITION_COLUMNS),
        _REASON_FIELD,
        StructField("released", BooleanType()),
        *schemas.EVENT,
    ]
)
_DISTINCT_EVENT_SCHEMA = StructType(
    [*schemas.LAKE_EVENT, StructField("first_seen_micros", LongType())]
)


def rejection_reason() -> Column:
    """Return a parsed message's rejection reason, or null if it is valid. Metering requires a timestamp and a user id."""
    return (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(F.col("id").isNull(), "no_id")
    )


def quarantine_table(spark: SparkSession, storage: str) -> AppendableTable:
    """Return the table of rejected messages, stored in full and partitioned by ``reason``."""
    return AppendableTable(
        spark,
        f"{storage}/quarantine",
        StructType([*schemas.MESSAGE, _REASON_FIELD]),
        ["reason"],
    )


def run_quarantine(
    source: StreamSource, storage: str, options: StreamOptions
) -> DataFrame:
    """Route each message to the ``<storage>/accepted`` lake or to ``<storage>/quarantine``, and return the latter."""
    messages = with_event_fields(source.read_stream()).withColumn(
        "reason", rejection_reason()
    )
    accepted = EventLake(source.spark, f"{storage}/accepted")
    quarantine = quarantine_table(source.spark, storage)
    quarantine.finish_rewrite()

    def write_batch(batch: DataFrame, number: int) -> None:
        with cached(batch) as parsed:
            accepted.data.append_batch(
                partition_by_hour(
                    parsed.filter("reason IS NULL"), options.files_per_hour
                ),
                number,
            )
            quarantine.append_batch(parsed.filter(all_not_null("reason")), number)

    # The raw payload is only needed downstream for rejected messages.
    writer = messages.withColumn(
        "value", F.when(all_not_null("reason"), F.col("value"))
    ).writeStream.foreachBatch(write_batch)
    run(
        source.spark,
        options,
        writer.option("checkpointLocation", f"{storage}/quarantine_checkpoint"),
    )
    return quarantine.read()


def _apply_replay(replays: VersionStore, number: int, storage: str) -> DataFrame:
    """Append a replay's released events to the accepted lake and delete them from quarantine. Both steps are idempotent."""
    spark = replays.spark
    quarantine = quarantine_table(replays.spark, storage)
    replay_results = read_folder(spark, replays.folder(number), _REPLAY_RESULT_SCHEMA)
    released = replay_results.filter("released")
    accepted = EventLake(spark, f"{storage}/accepted").data
    accepted.append_once(partition_by_hour(released), "quarantine-replay", number)
    quarantine.finish_rewrite()
    released_counts = (
        quarantine.read()
        .join(released, _POSITION_COLUMNS, "left_semi")
        .groupBy(quarantine.folder_column())
        .count()
    )
    released_counts = dict(released_counts.collect())
    quarantine.rewrite(
        released_counts,
        lambda df: df.join(released, _POSITION_COLUMNS, "left_anti"),
        -sum(released_counts.values()),
    )
    return replay_results


def replay_quarantine(spark: SparkSession, storage: str) -> DataFrame:
    """Reparse the quarantined payloads with repair enabled, and release those that now have a timestamp and a user id.

    The results are written to ``<storage>/replays`` before any data moves, and are returned. Each replay first
    completes the previous one, so no event is duplicated or lost. Run it between runs of the quarantine stream.
    """
    replays = VersionStore(spark, f"{storage}/replays")
    for latest_version in replays.complete()[-1:]:
        _apply_replay(replays, latest_version, storage)
    repaired = with_event_fields(quarantine_table(spark, storage).read(), repair=True)
    next_version = replays.unused()
    replays.write(
        repaired.withColumn("released", all_not_null("timestamp", "id")).select(
            *_REPLAY_RESULT_SCHEMA.names
        ),
        next_version,
    )
    return _apply_replay(replays, next_version, storage)


def _store_new_events(
    batch: DataFrame, number: int, table: AppendableTable, remembered_for: timedelta
) -> None:
    """Append a deduplicated micro-batch, dropping duplicates of stored events that are older than the state TTL."""
    with cached(batch) as events:
        # A duplicate has the same timestamp as its original, so only the batch's hour partitions need checking.
        max_seen_by_hour = dict(
            events.groupBy(time_bucket("timestamp", HOUR))
            .max("first_seen_micros")
            .collect()
        )
        expiry_cutoff = max(max_seen_by_hour.values(), default=0) - to_micros(
            remembered_for
        )
        stored_events = table.read({Hour(hour).folder for hour in max_seen_by_hour})
        expired_events = stored_events.filter(
            F.col("first_seen_micros") <= expiry_cutoff
        ).alias("stored")
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}"))
            for name in schemas.EVENT.names
        ]
        new_events = (
            events.alias("new")
            .join(expired_events, join_condition, "left_anti")
            .withColumns(hour_partition_columns("timestamp"))
        )
        table.append_batch(new_events.hint("rebalance", *schemas.HOUR_COLUMNS), number)


def run_dedup(
    source: StreamSource,
    storage: str,
    options: StreamOptions,
    remembered_for: timedelta = DEDUP_STATE_TTL,
) -> DataFrame:
    """Deduplicate the events that have a timestamp and an id into ``<storage>/distinct/data``, and return them.

    Duplicates are detected however late they arrive. The state store retains events for ``remembered_for`` in
    processing time, so device clocks cannot affect it. Each micro-batch is anti-joined only against stored events
    older than that, in the hour partitions it touches. Live traffic has very few of these, and Parquet statistics
    let the scan skip the other files.
    """
    table = AppendableTable(
        source.spark,
        f"{storage}/distinct/data",
        _DISTINCT_EVENT_SCHEMA,
        schemas.HOUR_COLUMNS,
    )
    deduplicated = (
        with_event_fields(source.read_stream())
        .filter(all_not_null("timestamp", "id"))
        .select(*schemas.EVENT.names, F.current_timestamp().alias("seen"))
        # Spark evicts a key once the watermark, which lags by the delay, passes the key's time plus the delay.
        .withWatermark("seen", interval(remembered_for / 2 + timedelta(seconds=1)))
        .dropDuplicatesWithinWatermark(schemas.EVENT.names)
        .select(*schemas.EVENT.names, F.unix_micros("seen").alias("first_seen_micros"))
    )
    write_batch = partial(_store_new_events, table=table, remembered_for=remembered_for)
    writer = deduplicated.writeStream.foreachBatch(write_batch)
    run(
        source.spark,
        options,
        writer.option("checkpointLocation", f"{storage}/distinct/checkpoint"),
    )
    return table.read().select(*schemas.EVENT.names)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded messages, and return the quarantined ones with their reason and payload size."""
    messages = Dataset(spark, data_dir).device_messages
    quarantine = run_quarantine(
        messages, new_scratch_dir(spark, "quarantine"), StreamOptions.backlog(messages)
    )
    payload_size = F.length("value").cast("long").alias("payload_size")
    return quarantine.select(
        "partition_no", "offset_no", "received_at", "reason", payload_size
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded messages, replay the quarantine, and return each quarantined record after repair."""
    messages = Dataset(spark, data_dir).device_messages
    storage = new_scratch_dir(spark, "quarantine-replay")
    run_quarantine(messages, storage, StreamOptions.backlog(messages))
    return replay_quarantine(spark, storage)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the recorded message stream, and return the stored events."""
    messages = Dataset(spark, data_dir).device_messages
    return run_dedup(
        messages, new_scratch_dir(spark, "dedup"), StreamOptions.backlog(messages)
    )
