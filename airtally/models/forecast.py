"""Next-day forecast of each antenna's hourly device count.

The model is a daily curve per antenna: its mean for each hour of the day, shrunk towards the network-wide
curve scaled to the antenna's overall mean. Hours with few or no readings rely mostly on the network curve.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    hour_start,
    timestamp_literal,
    time_bucket,
    time_bucket_start,
)
from airtally.functions.nulls import coalesce_zero
from airtally.operators.readings import filter_valid_device_counts
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version
from airtally.tables.scratch import materialize, new_scratch_dir

log = logging.getLogger(__name__)

# Weight of the network-wide prior, as an equivalent number of the antenna's own readings.
NETWORK_WEIGHT = 1.0


def fit_daily_curves(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``predicted`` count per antenna and ``hour_of_day``, with the antenna's mean as ``baseline``."""
    antenna_window = Window.partitionBy("antenna_id")
    observed = (
        filter_valid_device_counts(readings)
        .filter(F.col("timestamp") < timestamp_literal(cutoff))
        .groupBy("antenna_id", hour_of_day("timestamp").alias("hour_of_day"))
        .agg(
            F.sum(F.col("value").cast("double")).alias("devices"),
            F.count("*").alias("readings"),
        )
        .withColumn(
            "baseline",
            F.sum("devices").over(antenna_window)
            / F.sum("readings").over(antenna_window),
        )
    )
    observed = materialize(observed, "observed-curves")
    seasonal_factor = F.try_divide(
        F.sum("devices"), F.sum(F.col("baseline") * F.col("readings"))
    )
    factor_by_hour = dict(
        observed.groupBy("hour_of_day").agg(seasonal_factor).dropna().collect()
    )
    network_curve = F.lit([factor_by_hour.get(hour, 1.0) for hour in range(24)])
    weighted_prior = NETWORK_WEIGHT * F.col("baseline") * F.col("factor")
    predicted = (coalesce_zero("devices") + weighted_prior) / (
        coalesce_zero("readings") + NETWORK_WEIGHT
    )
    return (
        observed.groupBy("antenna_id")
        .agg(F.max("baseline").alias("baseline"))
        .select("*", F.posexplode(network_curve).alias("hour_of_day", "factor"))
        .join(observed.drop("baseline"), ["antenna_id", "hour_of_day"], "left")
        .select("antenna_id", "hour_of_day", predicted.alias("predicted"), "baseline")
    )


def forecast_day(curves: DataFrame, readings: DataFrame, day: datetime) -> DataFrame:
    """Forecast the UTC day starting at ``day``, joined with the ``actual`` hourly means where available."""
    actuals = (
        filter_valid_device_counts(readings)
        .filter(
            (F.col("timestamp") >= timestamp_literal(day))
            & (F.col("timestamp") < timestamp_literal(day + DAY))
        )
        .groupBy("antenna_id", hour_start("timestamp").alias("hour_start"))
        .agg(F.avg("value").alias("actual"))
    )
    return (
        curves.withColumn(
            "hour_start",
            time_bucket_start(
                time_bucket(timestamp_literal(day), HOUR) + F.col("hour_of_day"), HOUR
            ),
        )
        .join(actuals, ["antenna_id", "hour_start"], "left")
        .select("antenna_id", "hour_start", "predicted", "actual", "baseline")
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and baseline, over the hours with readings."""
    mae_cols = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    )
    return forecast.agg(F.count("actual").alias("hours"), *mae_cols)


def run_forecast(readings: DataFrame, day: datetime, output_dir: str) -> DataFrame:
    """Fit on the readings before ``day``, publish the model, forecast and metrics, and return the forecast."""
    curves = publish_version(fit_daily_curves(readings, day), f"{output_dir}/model")
    forecast = publish_version(
        forecast_day(curves, readings, day), f"{output_dir}/forecast"
    )
    log.info(
        "forecast quality: %s",
        publish_version(evaluate_forecast(forecast), f"{output_dir}/quality").first(),
    )
    return forecast


def antenna_load_forecast(
    spark: SparkSession, data_dir: str, day: datetime = datetime(2024, 3, 4, tzinfo=UTC)
) -> DataFrame:
    """Return the predicted and actual device counts per antenna and hour of ``day``, fitted on earlier readings.

    Hours with low predicted load are candidates for maintenance and power saving.
    """
    return run_forecast(
        Dataset(spark, data_dir).antenna_readings.read(),
        day,
        new_scratch_dir(spark, "forecast"),
    )
