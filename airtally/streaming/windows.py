"""Event-time windowing and watermarking for the streaming layer.

A window closes once its end is at or before the watermark: the maximum event time of the aggregated rows minus
the watermark delay. The window is then emitted, its state is evicted, and late events for it are dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import hour_start, interval
from airtally.operators.totals import WATERMARK_DELAY


def with_watermark(df: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add an event-time watermark. Apply filters and joins first, so that dropped rows do not advance it.

    Spark's watermark starts at the Unix epoch, so pre-1970 rows would be late even in the first micro-batch. They
    are moved into the first hour of 1970 by a ``shift`` in microseconds, which ``aggregate_by_window`` reverses.
    """
    shift = F.greatest(-F.unix_micros(hour_start("timestamp")), F.lit(0))
    shifted_timestamp = F.timestamp_micros(F.unix_micros("timestamp") + shift)
    return df.withColumns(
        {"shift": shift, "timestamp": shifted_timestamp}
    ).withWatermark("timestamp", interval(delay))


def aggregate_by_window(
    watermarked_df: DataFrame,
    width: timedelta,
    keys: Sequence[str],
    *aggregates: Column,
    every: timedelta | None = None
) -> DataFrame:
    """Aggregate the output of ``with_watermark`` by ``keys`` and ``window_start``.

    Windows are half-open and start at intervals that evenly divide the hour. They slide by ``every`` if it is
    given, and are tumbling otherwise.
    """
    window = F.window("timestamp", interval(width), interval(every or width))
    totals = watermarked_df.groupBy(*keys, window, "shift").agg(*aggregates)
    window_start = F.expr(
        "timestamp_micros(unix_micros(window.start) - shift) AS window_start"
    )
    return totals.select(*keys, window_start, *totals.columns[-len(aggregates) :])
