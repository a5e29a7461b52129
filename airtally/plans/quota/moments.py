"""Quota checks at event-level granularity.

A running total over each user's events would sort the whole lake and put the busiest user in a single task. These
reports first pre-aggregate by user and time slice, which bounds the running total within each slice. Only the
few candidate slices left after pruning are then processed at event level, each independently.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    HOUR,
    hour_start,
    to_micros,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from airtally.functions.nulls import coalesce_zero
from airtally.operators.lookup import lookup_join
from airtally.operators.usage import filter_metered_events, with_quota
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize

# Limits skew by splitting each user's events into 144 slices per day.
TIME_SLICE = timedelta(minutes=10)
_SLICES_PER_HOUR = HOUR // TIME_SLICE


def _assign_time_slices(events: DataFrame) -> DataFrame:
    return filter_metered_events(events, "id").select(
        "id", time_bucket("timestamp", TIME_SLICE).alias("slice"), "timestamp", "bytes"
    )


def _aggregate_slices(events: DataFrame, users: DataFrame) -> DataFrame:
    """Sum all bytes (``net``) and positive bytes (``gain``) per user and slice, for users with a quota."""
    positive_bytes = F.sum(F.greatest("bytes", F.lit(0))).alias("gain")
    return with_quota(
        _assign_time_slices(events)
        .groupBy("id", "slice")
        .agg(F.sum("bytes").alias("net"), positive_bytes),
        users,
    )


def _with_running_usage(usage_deltas: DataFrame) -> DataFrame:
    """Add ``usage``: the slice's opening total (``carried``) plus the running total of ``change`` within the slice."""
    slice_window = Window.partitionBy("id", "slice").orderBy("timestamp")
    return usage_deltas.withColumn(
        "usage", F.col("carried") + F.sum("change").over(slice_window)
    )


def crossing_moments(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the first timestamp in each hour at which a user's running usage exceeds the quota.

    Events with the same timestamp are summed together. Refunds may bring ``hour_usage`` back under the quota.
    """
    quota = F.col("quota")
    hour_window = Window.partitionBy("id", "hour_start")
    preceding_window = hour_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_slices = (
        _aggregate_slices(events, users)
        .withColumn(
            "hour_start", hour_start(time_bucket_start(F.col("slice"), TIME_SLICE))
        )
        .withColumns(
            {
                "carried": coalesce_zero(F.sum("net").over(preceding_window)),
                "hour_usage": F.sum("net").over(hour_window),
            }
        )
        .withColumn(
            "crossed_before",
            F.count_if(F.col("carried") + F.col("net") > quota).over(preceding_window)
            > 0,
        )
        .filter((F.col("carried") + F.col("gain") > quota) & ~F.col("crossed_before"))
        .select("id", "slice", "hour_start", "quota", "hour_usage", "carried")
    )
    usage_deltas = (
        lookup_join(
            _assign_time_slices(events),
            materialize(candidate_slices, "crossing-slices"),
            ["id", "slice"],
        )
        .groupBy(*candidate_slices.columns, "timestamp")
        .agg(F.sum("bytes").alias("change"))
    )
    return (
        _with_running_usage(usage_deltas)
        .filter(F.col("usage") > quota)
        .groupBy("id", "hour_start", "quota")
        .agg(
            F.min("timestamp").alias("crossed_at"),
            F.min_by("usage", "timestamp").alias("usage_at_crossing"),
            F.max("hour_usage").alias("hour_usage"),
        )
    )


def _find_candidate_peak_slices(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the slices in which rolling usage could both exceed the quota and be the daily peak."""
    user_window = Window.partitionBy("id").orderBy("slice")
    past_hour_window = user_window.rangeBetween(-_SLICES_PER_HOUR, -1)
    expiring_slice_window = user_window.rangeBetween(
        -_SLICES_PER_HOUR, -_SLICES_PER_HOUR
    )
    carried = F.col("carried")
    net = F.col("net")
    gain = F.col("gain")
    day_window = Window.partitionBy(
        "id", utc_date(time_bucket_start(F.col("slice"), TIME_SLICE))
    )
    return (
        _aggregate_slices(events, users)
        .withColumns(
            {
                "carried": coalesce_zero(F.sum(net).over(past_hour_window)),
                "expiring_gain": coalesce_zero(F.sum(gain).over(expiring_slice_window)),
                "expiring_refunds": coalesce_zero(
                    F.sum(gain - net).over(expiring_slice_window)
                ),
            }
        )
        .withColumn("at_most", carried + gain + F.col("expiring_refunds"))
        .filter(F.col("at_most") > F.col("quota"))
        .withColumn(
            "day_reaches",
            F.max(carried + net - F.col("expiring_gain")).over(day_window),
        )
        .filter(F.col("at_most") >= F.col("day_reaches"))
        .select("id", "slice", "quota", "carried")
    )


def rolling_peaks(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the peak usage in any 60-minute window ending at an event, per user and UTC date, if it exceeds the quota."""
    # Each slice needs its own events, which enter the rolling window, and those from an hour earlier, which leave it.
    required_slices = (
        _find_candidate_peak_slices(events, users)
        .withColumn("hours_ago", F.explode(F.lit([0, 1])))
        .withColumn("slice", F.col("slice") - F.col("hours_ago") * _SLICES_PER_HOUR)
    )
    enters_window = F.col("hours_ago") == 0
    usage_deltas = (
        lookup_join(
            _assign_time_slices(events),
            materialize(required_slices, "peak-slices"),
            ["id", "slice"],
        )
        .withColumn(
            "timestamp",
            F.timestamp_micros(
                F.unix_micros("timestamp") + F.col("hours_ago") * to_micros(HOUR)
            ),
        )
        .groupBy(
            "id",
            time_bucket("timestamp", TIME_SLICE).alias("slice"),
            "quota",
            "carried",
            "timestamp",
        )
        .agg(
            F.sum(
                F.when(enters_window, F.col("bytes")).otherwise(-F.col("bytes"))
            ).alias("change"),
            F.bool_or(enters_window).alias("is_event_time"),
        )
    )
    peak = F.max(F.struct("usage", -F.unix_micros("timestamp"), "timestamp"))
    return (
        _with_running_usage(usage_deltas)
        .filter(F.col("is_event_time") & (F.col("usage") > F.col("quota")))
        .groupBy("id", utc_date("timestamp").alias("usage_date"), "quota")
        .agg(peak["usage"].alias("peak_usage"), peak["timestamp"].alias("peak_at"))
    )


def quota_crossing_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user hour whose running usage exceeded the quota, with the time to start throttling."""
    dataset = Dataset(spark, data_dir)
    return crossing_moments(dataset.usage_events.read(), dataset.user_metadata.read())


def rolling_hour_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and UTC date on which usage in a rolling 60-minute window exceeded the quota.

    The hourly report can miss a burst that spans an hour boundary, because it is split across two hours.
    """
    dataset = Dataset(spark, data_dir)
    return rolling_peaks(dataset.usage_events.read(), dataset.user_metadata.read())
