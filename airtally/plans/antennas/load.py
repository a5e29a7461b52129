"""Antenna traffic reports for capacity planning. Traffic from unknown users is included.

Events are aggregated before any sort or list collection, so high-traffic antennas do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    DAY,
    HOUR,
    hour_start,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from airtally.operators.totals import LIVE_WINDOW
from airtally.operators.usage import filter_metered_events
from airtally.sources.dataset import Dataset

_WINDOWS_PER_DAY = DAY // LIVE_WINDOW
_P95_RANK = -(-95 * _WINDOWS_PER_DAY // 100)


def top_users(events: DataFrame, places: int = 5) -> DataFrame:
    """Return the top users by bytes per antenna and UTC date, with their share. Ties go to the smaller id."""
    valid_events = filter_metered_events(events, "id", "antenna_id").withColumn(
        "usage_date", utc_date("timestamp")
    )
    group_keys = ["antenna_id", "usage_date"]
    user_totals = valid_events.groupBy(*group_keys, "id").agg(
        F.sum("bytes").alias("total_bytes")
    )
    # The rank filter lets each task shuffle only its local top N users per antenna.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("total_bytes"), "id")
    )
    return (
        user_totals.withColumn("place", rank)
        .filter(F.col("place") <= places)
        .join(
            user_totals.groupBy(*group_keys).agg(
                F.sum("total_bytes").alias("day_bytes")
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "place",
            "id",
            "total_bytes",
            F.try_divide("total_bytes", "day_bytes").alias("share"),
        )
    )


def busy_hours(events: DataFrame) -> DataFrame:
    """Return each antenna's peak hour by bytes per UTC date, with its user count and share. Ties go to the earliest."""
    peak_hour = F.max(
        F.struct("busy_bytes", -F.unix_seconds("busy_hour"), "busy_hour", "busy_users")
    )
    return (
        filter_metered_events(events, "antenna_id")
        .groupBy("antenna_id", hour_start("timestamp").alias("busy_hour"))
        .agg(
            F.sum("bytes").alias("busy_bytes"),
            F.count_distinct("id").alias("busy_users"),
        )
        .groupBy("antenna_id", utc_date("busy_hour").alias("usage_date"))
        .agg(
            *(
                peak_hour[name].alias(name)
                for name in ("busy_hour", "busy_bytes", "busy_users")
            ),
            F.sum("busy_bytes").alias("day_bytes"),
        )
        .withColumn("busy_share", F.try_divide("busy_bytes", "day_bytes"))
    )


def p95_loads(events: DataFrame) -> DataFrame:
    """Compute the 95th percentile and peak of each antenna's 288 five-minute sums per day. Idle windows count as 0."""
    zero_padding = F.array_repeat(
        F.lit(0).cast("long"), _WINDOWS_PER_DAY - F.size("active")
    )
    return (
        filter_metered_events(events, "antenna_id")
        .groupBy("antenna_id", time_bucket("timestamp", LIVE_WINDOW).alias("window"))
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy(
            "antenna_id",
            utc_date(time_bucket_start(F.col("window"), LIVE_WINDOW)).alias(
                "usage_date"
            ),
        )
        .agg(F.collect_list("bytes").alias("active"))
        .withColumn("ascending", F.sort_array(F.concat("active", zero_padding)))
        .select(
            "antenna_id",
            "usage_date",
            F.element_at("ascending", _P95_RANK).alias("p95_bytes"),
            F.element_at("ascending", -1).alias("peak_bytes"),
            F.size("active").cast("long").alias("active_windows"),
        )
    )


def traffic_spikes(
    events: DataFrame, factor: int = 10, min_history_hours: int = 6
) -> DataFrame:
    """Find antenna hours above ``factor`` times the lower median of the active hours in the preceding 24."""
    trailing_window = (
        Window.partitionBy("antenna_id").orderBy("hour").rangeBetween(-24, -1)
    )
    history_size = F.size("history")
    baseline = F.col("baseline_bytes")
    return (
        filter_metered_events(events, "antenna_id")
        .groupBy("antenna_id", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(F.sum("bytes").alias("total_bytes"))
        .withColumn("history", F.collect_list("total_bytes").over(trailing_window))
        .filter(history_size >= min_history_hours)
        .select(
            "antenna_id",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "total_bytes",
            F.get(
                F.sort_array("history"), F.floor((history_size - 1) / 2).cast("int")
            ).alias("baseline_bytes"),
            history_size.cast("long").alias("history_hours"),
        )
        .filter(
            (baseline > 0)
            & (F.col("total_bytes") > F.try_multiply(baseline, F.lit(factor)))
        )
    )


def top_users_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five users by bytes per antenna and UTC date.

    A large ``share`` means that contacting one customer may help more than adding capacity.
    """
    return top_users(Dataset(spark, data_dir).usage_events.read())


def antenna_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hour with the most bytes per antenna and UTC date.

    Radio capacity must be sized for that hour rather than the daily average.
    """
    return busy_hours(Dataset(spark, data_dir).usage_events.read())


def antenna_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 95th percentile five-minute load per antenna and UTC date.

    Backhaul links are billed on this figure, which excludes short bursts.
    """
    return p95_loads(Dataset(spark, data_dir).usage_events.read())


def antenna_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report antenna hours with more than ten times the median traffic of the preceding 24 hours.

    Spikes can indicate a crowd, an outage at a neighbouring antenna or a malfunctioning device.
    """
    return traffic_spikes(Dataset(spark, data_dir).usage_events.read())
