"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import to_micros, micros_between, time_bucket
from airtally.operators.skew import transform_with_skew_split
from airtally.operators.usage import filter_metered_events
from airtally.sources.dataset import Dataset

SESSION_GAP = timedelta(minutes=30)


def _with_session_start(
    intervals: DataFrame, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each user's activity intervals, which run from ``start_col`` to ``end_col``."""
    user_window = Window.partitionBy("id").orderBy(start_col)
    is_same_session = micros_between(
        F.lag(end_col).over(user_window), start_col
    ) <= to_micros(gap)
    with_boundaries = intervals.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def _sessionize_events(events: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize events with a single shuffle on user id."""
    return (
        _with_session_start(events, "timestamp", "timestamp", gap)
        .groupBy("id", "session_start")
        .agg(
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("events"),
            F.sum("bytes").alias("total_bytes"),
            F.size(F.collect_set("antenna_id")).cast("long").alias("antennas"),
            F.size(F.collect_set("app")).cast("long").alias("apps"),
        )
    )


def _sessionize_by_slot(events: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize hot keys, such as always-on devices, without sorting or collecting their events in a single task.

    Events are bucketed into time slots of length ``gap``, so a user's events in one slot share a session. The
    slots are then merged into sessions.
    """
    bucketed = events.withColumn("slot", time_bucket("timestamp", gap))
    intervals = bucketed.groupBy("id", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return (
        bucketed.groupBy("id", "slot", "antenna_id", "app")
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("bytes"))
        .join(_with_session_start(intervals, "first", "last", gap), ["id", "slot"])
        .groupBy("id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("bytes").alias("total_bytes"),
            F.count_distinct("antenna_id").alias("antennas"),
            F.count_distinct("app").alias("apps"),
        )
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. A new session starts after more than ``gap`` of inactivity."""
    return transform_with_skew_split(
        filter_metered_events(events, "id"),
        "id",
        ordinary=partial(_sessionize_events, gap=gap),
        hot=partial(_sessionize_by_slot, gap=gap),
    )


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user session, using a 30-minute inactivity gap.

    Sessions show how long users stay online and how far they move, which hourly totals do not capture.
    """
    return sessions(Dataset(spark, data_dir).usage_events.read())
