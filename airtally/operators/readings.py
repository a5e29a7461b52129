"""Filter and aggregate device counts from antenna status readings, in streaming or batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.nulls import all_not_null

DEVICES_COUNT = "devices_count"


def filter_device_counts(readings: DataFrame) -> DataFrame:
    """Return the device count readings with a non-null antenna id and timestamp."""
    is_device_count = all_not_null("timestamp", "id") & (
        F.col("metric") == DEVICES_COUNT
    )
    return readings.filter(is_device_count).select(
        "timestamp", F.col("id").alias("antenna_id"), "value"
    )


def filter_valid_device_counts(readings: DataFrame) -> DataFrame:
    """Return the device counts, excluding nulls and the negative values that faulty sensors report."""
    return filter_device_counts(readings).filter(F.col("value") >= 0)


def count_antenna_location_rows(antennas: DataFrame) -> DataFrame:
    """Count the rows per ``antenna_id`` and ``location`` as ``copies``, which is used to weight readings."""
    return antennas.groupBy(F.col("id").alias("antenna_id"), "location").agg(
        F.count("*").alias("copies")
    )


def device_count_aggregates(
    sum_col: str, value_count: Column, max_col: str, min_col: str
) -> list[Column]:
    """Build aggregate expressions for the mean (weighted by ``copies``), maximum and minimum device count.

    Each input row summarizes ``value_count`` non-null readings by their sum, maximum and minimum.
    """
    weight = F.col("copies")
    mean = F.try_divide(
        F.sum(F.col(sum_col).cast("double") * weight), F.sum(value_count * weight)
    )
    return [
        mean.alias("avg_devices_count"),
        F.max(max_col).alias("max_devices_count"),
        F.min(min_col).alias("min_devices_count"),
    ]
