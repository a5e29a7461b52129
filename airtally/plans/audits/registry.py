"""Audit the antenna table for issues that make reports by location drop or duplicate traffic and readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.nulls import all_not_null, sum_or_zero
from airtally.sources.dataset import Dataset

_MEASURES = ("registry_rows", "locations", "events", "total_bytes", "readings")
_PROBLEM_EXPR = """
    CASE
        WHEN registry_rows = 0 THEN 'unregistered'
        WHEN locations = 0 THEN 'no_location'
        WHEN locations > 1 THEN 'several_locations'
        WHEN registry_rows > 1 THEN 'repeated'
        WHEN events + readings = 0 THEN 'unused'
    END"""


def find_registry_faults(
    antennas: DataFrame, events: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return antennas that are unused or not registered exactly once with a location, with their usage totals.

    ``problem`` is the first match among unregistered, no_location, several_locations, repeated and unused.
    """
    antenna_id = F.col("id").alias("antenna_id")
    row_count = F.count("*")
    source_aggregates = [
        antennas.groupBy(antenna_id).agg(
            row_count.alias("registry_rows"),
            F.count_distinct("location").alias("locations"),
        ),
        events.groupBy("antenna_id").agg(
            row_count.alias("events"), F.sum("bytes").alias("total_bytes")
        ),
        readings.groupBy(antenna_id).agg(row_count.alias("readings")),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            source_aggregates,
        )
        .groupBy("antenna_id")
        .agg(*(sum_or_zero(name).alias(name) for name in _MEASURES))
        .selectExpr("antenna_id", f"{_PROBLEM_EXPR} AS problem", *_MEASURES)
        .filter(all_not_null("antenna_id", "problem"))
    )


def antenna_registry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return antennas that are missing, duplicated, ambiguous or unused in the antenna table, with their traffic."""
    dataset = Dataset(spark, data_dir)
    return find_registry_faults(
        dataset.antenna_metadata.read(),
        dataset.usage_events.read(),
        dataset.antenna_readings.read(),
    )
