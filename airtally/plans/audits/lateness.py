"""Estimate the late data that the speed layer drops, based on message arrival times.

The stream is assumed to run one micro-batch per clock minute. Each event is checked against the ``front`` column,
which drives the watermark: the maximum event time among known users' messages from all earlier minutes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    DAY,
    MINUTE,
    hour_start,
    to_micros,
    micros_between,
    time_bucket,
    time_bucket_start,
)
from airtally.functions.nulls import sum_or_zero
from airtally.operators.lookup import lookup_join
from airtally.operators.parse import with_event_fields
from airtally.operators.totals import WATERMARK_DELAY, LIVE_WINDOW
from airtally.operators.users import match_users
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize

LATENESS_LIMITS_MINUTES = (0, 1, 5, 15, 60, 240)


def _compute_max_event_times(arrivals: DataFrame) -> DataFrame:
    """Compute the maximum event time seen before each minute (``front``) and overall (``last_front``).

    The running maximum is partitioned by day. An array of per-day maxima carries it across day boundaries.
    """
    arrivals_with_day = arrivals.withColumn(
        "day", F.floor(F.col("minute") / (DAY // MINUTE))
    )
    daily_maxima = (
        arrivals_with_day.groupBy("day")
        .agg(F.max("latest").alias("latest"))
        .agg(F.collect_list(F.struct("day", "latest")))
    )
    preceding_minutes = (
        Window.partitionBy("day")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_days = F.filter("days", lambda entry: entry["day"] < F.col("day"))
    return (
        arrivals_with_day.groupBy("day", "minute")
        .agg(F.max(F.max("latest")).over(preceding_minutes).alias("front_today"))
        .withColumn("days", daily_maxima.scalar())
        .select(
            "minute",
            F.greatest("front_today", F.array_max(preceding_days["latest"])).alias(
                "front"
            ),
            F.array_max("days.latest").alias("last_front"),
        )
    )


def _aggregate_arrivals(
    messages: DataFrame, users: DataFrame, weight: Column, *extra_keys: str
) -> DataFrame:
    """Sum weighted events and bytes by arrival minute and ``window``, and join each minute's maximum event times."""
    minute = time_bucket("received_at", MINUTE)
    window = time_bucket("timestamp", LIVE_WINDOW)
    arrivals = (
        match_users(with_event_fields(messages), users, "received_at", costly=True)
        .groupBy(minute.alias("minute"), window.alias("window"), *extra_keys)
        .agg(
            F.sum(weight).alias("events"),
            F.sum(F.col("bytes") * weight).alias("bytes"),
            F.max("timestamp").alias("latest"),
        )
    )
    arrivals = materialize(arrivals, "arrivals")
    return lookup_join(
        arrivals, materialize(_compute_max_event_times(arrivals), "fronts"), "minute"
    )


def _is_window_closed(max_event_time_col: str, watermark_delay: timedelta) -> Column:
    window_end = time_bucket_start(F.col("window") + 1, LIVE_WINDOW)
    return micros_between(window_end, max_event_time_col) >= to_micros(watermark_delay)


def compute_loss_by_lateness_limit(
    messages: DataFrame,
    users: DataFrame,
    limits_minutes: Sequence[int] = LATENESS_LIMITS_MINUTES,
) -> DataFrame:
    """For each lateness limit in minutes, sum the events and bytes that would arrive after their window closed."""

    def aggregate_losses(limit_minutes: int) -> Column:
        is_dropped = _is_window_closed("front", limit_minutes * MINUTE)
        return F.struct(
            F.lit(limit_minutes).alias("limit_minutes"),
            sum_or_zero("events").alias("events"),
            sum_or_zero(F.when(is_dropped, F.col("events"))).alias("lost_events"),
            sum_or_zero(F.when(is_dropped, F.col("bytes"))).alias("lost_bytes"),
        )

    return (
        _aggregate_arrivals(messages, users, F.lit(1))
        .agg(F.array(*map(aggregate_losses, limits_minutes)).alias("by_limit"))
        .select(F.inline("by_limit"))
        .withColumn("lost_share", F.try_divide("lost_events", "events"))
    )


def reconcile_layers(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Split the batch layer's hourly bytes per antenna into what the speed layer wrote, dropped or holds in state."""
    status_expr = (
        F.when(_is_window_closed("front", WATERMARK_DELAY), "late")
        .when(_is_window_closed("last_front", WATERMARK_DELAY), "live")
        .otherwise("open")
    )

    def sum_for_status(measure: str, status: str) -> Column:
        return sum_or_zero(F.when(F.col("fate") == status, F.col(measure))).alias(
            f"{status}_{measure}"
        )

    return (
        _aggregate_arrivals(messages, users, F.col("copies"), "antenna_id")
        .withColumn("fate", status_expr)
        .groupBy(
            hour_start(time_bucket_start(F.col("window"), LIVE_WINDOW)).alias(
                "hour_start"
            ),
            "antenna_id",
        )
        .agg(
            sum_or_zero("bytes").alias("batch_bytes"),
            *(sum_for_status("bytes", status) for status in ("live", "late", "open")),
            sum_for_status("events", "late"),
        )
    )


def lateness_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate lateness limit, with the events and bytes that would be dropped as late.

    A longer limit drops less data but delays every total. This measures the trade-off on recorded traffic.
    """
    dataset = Dataset(spark, data_dir)
    return compute_loss_by_lateness_limit(
        dataset.device_messages.read(), dataset.user_metadata.read()
    )


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the speed and batch layers by splitting bytes per antenna and hour into live, late and open."""
    dataset = Dataset(spark, data_dir)
    return reconcile_layers(
        dataset.device_messages.read(), dataset.user_metadata.read()
    )
