"""Usage rules for reports: events need a timestamp, duplicates and refunds are included, and null bytes count as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import hour_start
from airtally.functions.nulls import coalesce_zero, all_not_null
from airtally.operators.users import largest_quotas


def filter_metered_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Keep events with a non-null timestamp and ``required_columns``, and replace null bytes with 0."""
    return events.filter(all_not_null("timestamp", *required_columns)).withColumn(
        "bytes", coalesce_zero("bytes")
    )


def compute_hourly_usage(events: DataFrame) -> DataFrame:
    """Sum each user's bytes as ``usage`` for every UTC hour with events."""
    return (
        filter_metered_events(events, "id")
        .groupBy("id", hour_start("timestamp").alias("hour_start"))
        .agg(F.sum("bytes").alias("usage"))
    )


def with_quota(period_usage: DataFrame, users: DataFrame) -> DataFrame:
    """Add each user's maximum ``quota`` and drop users without one.

    Expects rows already aggregated per period, so that heavy users do not skew the join.
    """
    return period_usage.join(largest_quotas(users), "id")
