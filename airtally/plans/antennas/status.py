"""Reports on antenna status readings: device counts and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    DAY,
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    time_bucket,
)
from airtally.functions.nulls import all_not_null
from airtally.operators.lookup import lookup_join
from airtally.operators.readings import (
    filter_device_counts,
    device_count_aggregates,
    count_antenna_location_rows,
)
from airtally.operators.usage import filter_metered_events
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize


def hourly_devices_by_location(readings: DataFrame, antennas: DataFrame) -> DataFrame:
    """Compute the mean, maximum and minimum device count per location and UTC hour."""
    return (
        filter_device_counts(readings)
        # Pre-aggregate per antenna and hour so frequent readings and duplicate antenna rows do not inflate the join.
        .groupBy("antenna_id", hour_start("timestamp").alias("date"))
        .agg(
            F.sum(F.col("value").cast("double")).alias("total"),
            F.count("value").alias("number"),
            F.max("value").alias("largest"),
            F.min("value").alias("smallest"),
        )
        .join(count_antenna_location_rows(antennas), "antenna_id")
        .groupBy("location", "date")
        .agg(*device_count_aggregates("total", F.col("number"), "largest", "smallest"))
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between an antenna's readings, across all metrics.

    A gap is ``ongoing`` if it runs from the antenna's last reading to the latest reading in the network.
    """
    valid_readings = readings.filter(all_not_null("timestamp", "id"))
    next_reading_time = F.lead("first_heard").over(
        Window.partitionBy("antenna_id").orderBy("hour")
    )
    # Such a gap cannot fit within one clock hour, so only each hour's first and last readings are needed.
    return (
        valid_readings.groupBy(
            F.col("id").alias("antenna_id"),
            time_bucket("timestamp", HOUR).alias("hour"),
        )
        .agg(
            F.min("timestamp").alias("first_heard"),
            F.max("timestamp").alias("silent_from"),
        )
        .withColumn("next_heard", next_reading_time)
        .select(
            "antenna_id",
            "silent_from",
            F.coalesce(
                "next_heard", valid_readings.agg(F.max("timestamp")).scalar()
            ).alias("silent_to"),
            F.col("next_heard").isNull().alias("ongoing"),
        )
        .filter(micros_between("silent_from", "silent_to") > to_micros(HOUR))
    )


def find_reading_gaps_with_traffic(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each reading gap with the antenna's event count and total bytes strictly within it."""
    gaps = materialize(find_reading_gaps(readings), "silences")
    gap_keys = ["antenna_id", "silent_from"]
    metered_events = filter_metered_events(events, "antenna_id").withColumn(
        "day", time_bucket("timestamp", DAY)
    )
    # Bucketing by day turns the range join into an equi-join in which an event matches at most 25 gaps. Only days
    # with events are kept, because a single reading from a reset clock creates a gap spanning decades.
    spanned_days = F.sequence(
        time_bucket("silent_from", DAY), time_bucket("silent_to", DAY)
    )
    gap_days = gaps.withColumn(
        "event_days",
        metered_events.select("day").distinct().agg(F.collect_list("day")).scalar(),
    )
    gap_days = gap_days.select(
        *gap_keys,
        "silent_to",
        F.explode(F.array_intersect(spanned_days, "event_days")).alias("day")
    )
    gap_days = materialize(gap_days, "silent-days")
    traffic = (
        lookup_join(
            metered_events.select("antenna_id", "day", "timestamp", "bytes"),
            gap_days,
            ["antenna_id", "day"],
        )
        .filter(
            (F.col("silent_from") < F.col("timestamp"))
            & (F.col("timestamp") < F.col("silent_to"))
        )
        .groupBy(*gap_keys)
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("total_bytes"))
    )
    return gaps.join(traffic, gap_keys, "left").fillna(0, ["events", "total_bytes"])


def devices_by_location_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report antenna device count statistics per location and UTC hour.

    A reading counts once per matching row in the antenna table.
    """
    dataset = Dataset(spark, data_dir)
    return hourly_devices_by_location(
        dataset.antenna_readings.read(), dataset.antenna_metadata.read()
    )


def antenna_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gap of more than an hour in an antenna's readings, with the traffic during it.

    Traffic within a gap means that only monitoring failed; no traffic suggests a real outage.
    """
    dataset = Dataset(spark, data_dir)
    return find_reading_gaps_with_traffic(
        dataset.antenna_readings.read(), dataset.usage_events.read()
    )
