"""Daily and monthly byte totals per antenna, user and app, each rolled up from the next finer grain."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import utc_day_start, utc_date
from airtally.operators.totals import compute_hourly_sums
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import PartitionedTable, write_in_order
from airtally.tables.scratch import new_scratch_dir

_KEY_COLUMNS = ("id", "type")


def _month() -> Column:
    return F.trunc(utc_date("timestamp"), "month")


def _roll_up(totals: DataFrame, period_start_date: Column) -> DataFrame:
    return (
        totals.groupBy(
            utc_day_start(period_start_date).alias("timestamp"), *_KEY_COLUMNS
        )
        .agg(
            F.sum("value").alias("value"),
            F.sum("active_hours").alias("active_hours"),
            F.max("peak_hour_value").alias("peak_hour_value"),
        )
        .select("timestamp", "id", "value", "type", "active_hours", "peak_hour_value")
    )


def _write_partitioned_by_month(totals: DataFrame, path: str) -> DataFrame:
    totals_with_month = totals.withColumn("month", _month())
    table = PartitionedTable(
        totals.sparkSession, path, totals_with_month.schema, ["month"]
    )
    # There are few month partitions, so write without another shuffle. Sorting by key and time improves compression.
    table.replace(
        totals_with_month,
        write=partial(write_in_order, order_by=[*_KEY_COLUMNS, "timestamp"]),
    )
    return table.read().drop("month")


def store_rollups(events: DataFrame, users: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``bytes_daily`` and ``bytes_monthly`` under ``folder``, and return their union with a ``grain`` column.

    User ids are deduplicated, so each event of a known user counts once. Besides the total, each row has the
    key's number of active hours and its peak hourly value for the period.
    """
    # Each key has at most one row per hour regardless of traffic, so repartitioning by key does not cause skew.
    hourly_sums = compute_hourly_sums(
        events, users.select("id").distinct()
    ).repartition(*_KEY_COLUMNS)
    hourly_totals = hourly_sums.withColumns(
        {"active_hours": F.lit(1), "peak_hour_value": F.col("value")}
    )
    daily_totals = _write_partitioned_by_month(
        _roll_up(hourly_totals, utc_date("timestamp")), f"{folder}/bytes_daily"
    )
    monthly_totals = _write_partitioned_by_month(
        _roll_up(daily_totals, _month()), f"{folder}/bytes_monthly"
    )
    return daily_totals.select(F.lit("day").alias("grain"), "*").unionByName(
        monthly_totals.select(F.lit("month").alias("grain"), "*")
    )


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily and monthly byte totals, so that long-range charts need not scan hourly data."""
    dataset = Dataset(spark, data_dir)
    return store_rollups(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        new_scratch_dir(spark, "rollups"),
    )
