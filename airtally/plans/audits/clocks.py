"""Audit of clock skew between devices and the broker.

Event times come from the devices. A reset clock attributes traffic to hours far in the past, and a single clock
that runs ahead by more than the watermark delay closes the live layer's windows early for all users.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, SECOND, to_micros, micros_between
from airtally.functions.nulls import all_not_null, sum_or_zero
from airtally.operators.parse import with_event_fields
from airtally.operators.totals import WATERMARK_DELAY
from airtally.sources.dataset import Dataset


def find_clock_faults(
    messages: DataFrame, tolerance: timedelta = 5 * SECOND, stale_after: timedelta = DAY
) -> DataFrame:
    """Find users with ahead or stale messages, and sum the bytes those messages attribute to the wrong time.

    A message is ahead if its event time is more than ``tolerance`` after its arrival time, and stale if it is more
    than ``stale_after`` before it.
    """
    clock_offset = F.col("lead")
    is_ahead = clock_offset > to_micros(tolerance)
    is_stale = clock_offset < -to_micros(stale_after)
    return (
        with_event_fields(messages)
        .filter(all_not_null("timestamp", "id"))
        .withColumn("lead", micros_between("received_at", "timestamp"))
        .groupBy("id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_ahead).alias("ahead_messages"),
            sum_or_zero(F.when(is_ahead, F.col("bytes"))).alias("ahead_bytes"),
            (F.max(F.when(is_ahead, clock_offset)) / to_micros(SECOND)).alias(
                "max_ahead_seconds"
            ),
            F.bool_or(clock_offset > to_micros(WATERMARK_DELAY)).alias(
                "beyond_lateness_limit"
            ),
            F.count_if(is_stale).alias("stale_messages"),
            sum_or_zero(F.when(is_stale, F.col("bytes"))).alias("stale_bytes"),
        )
        .filter("ahead_messages > 0 OR stale_messages > 0")
    )


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose device clock runs ahead or was reset, with the affected traffic, across all partitions."""
    dataset = Dataset(spark, data_dir)
    return find_clock_faults(
        dataset.device_messages.read().union(dataset.drift_messages.read())
    )
