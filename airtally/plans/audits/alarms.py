"""Audit of false over-quota alarms caused by duplicate events or duplicate user rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import hour_start
from airtally.functions.nulls import all_not_null
from airtally.operators.users import count_user_rows
from airtally.sources.dataset import Dataset


def false_alarms(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the over-quota rows that fall within the quota after deduplicating events and users.

    The ``cause`` is ``repeated_user`` if deduplicating the user alone would clear the alarm, and
    ``repeated_events`` otherwise.
    """
    hourly_usage = (
        events.filter(all_not_null("timestamp", "id", "bytes"))
        .groupBy(*schemas.EVENT.names)
        .count()
        .groupBy("id", hour_start("timestamp").alias("hour_start"))
        .agg(
            F.expr("sum(bytes * count) AS received_usage"),
            F.expr("sum(bytes) AS true_usage"),
        )
    )
    classified_usage = hourly_usage.join(
        count_user_rows(users, "email", "quota"), "id"
    ).selectExpr(
        "id",
        "hour_start",
        "email",
        "quota",
        "received_usage * copies AS reported_usage",
        "true_usage",
        "if(received_usage <= quota, 'repeated_user', 'repeated_events') AS cause",
    )
    return classified_usage.filter("reported_usage > quota AND true_usage <= quota")


def false_quota_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report over-quota rows caused only by duplicate events or user rows, so billing can exclude them."""
    dataset = Dataset(spark, data_dir)
    return false_alarms(dataset.usage_events.read(), dataset.user_metadata.read())
