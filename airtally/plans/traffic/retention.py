"""User retention by first-seen date cohort."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import timestamp_literal, utc_date
from airtally.operators.usage import filter_metered_events
from airtally.sources.dataset import Dataset

# A reset device clock restarts at 1970, 1980 or 2000, long before any real event.
MIN_VALID_TIMESTAMP = datetime(2010, 1, 1, tzinfo=UTC)


def retention(
    events: DataFrame, users: DataFrame, earliest: datetime = MIN_VALID_TIMESTAMP
) -> DataFrame:
    """Return active users, bytes and retention rate per cohort (first-seen UTC date) and day offset.

    Events before ``earliest`` come from reset clocks and are dropped, as are ids missing from the user table.
    """
    return (
        filter_metered_events(events, "id")
        .filter(F.col("timestamp") >= timestamp_literal(earliest))
        .groupBy("id", utc_date("timestamp").alias("usage_date"))
        .agg(F.sum("bytes").alias("bytes"))
        .join(users, "id", "left_semi")
        # In both windows, each partition has at most one row per calendar date.
        .withColumn("cohort_date", F.min("usage_date").over(Window.partitionBy("id")))
        .groupBy(
            "cohort_date", F.datediff("usage_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("users"), F.sum("bytes").alias("total_bytes"))
        .withColumn(
            "retained_share",
            F.col("users") / F.max("users").over(Window.partitionBy("cohort_date")),
        )
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's new users who are active on later days, as an early indicator of churn."""
    dataset = Dataset(spark, data_dir)
    return retention(dataset.usage_events.read(), dataset.user_metadata.read())
