"""Hourly quota breach reports: consecutive streaks, top apps, and point-in-time quota checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import HOUR, hour_start, time_bucket, time_bucket_start
from airtally.functions.nulls import all_not_null
from airtally.operators.usage import (
    compute_hourly_usage,
    filter_metered_events,
    with_quota,
)
from airtally.operators.users import largest_quotas
from airtally.sources.dataset import Dataset


def _filter_over_quota(hourly_usage: DataFrame, users: DataFrame) -> DataFrame:
    return with_quota(hourly_usage, users).filter(F.col("usage") > F.col("quota"))


def breach_streaks(
    events: DataFrame, users: DataFrame, min_hours: int = 2
) -> DataFrame:
    """Return each user's streaks of at least ``min_hours`` consecutive over-quota hours, with usage and excess bytes."""
    # Gaps and islands: the hour number minus the row number is constant within a streak.
    streak_id = time_bucket("hour_start", HOUR) - F.row_number().over(
        Window.partitionBy("id").orderBy("hour_start")
    )
    return (
        _filter_over_quota(compute_hourly_usage(events), users)
        .withColumn("streak", streak_id)
        .groupBy("id", "streak")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("quota").alias("quota"),
            F.sum("usage").alias("usage"),
            F.sum(F.col("usage") - F.col("quota")).alias("excess_bytes"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("streak")
    )


def breach_apps(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return each over-quota hour with its top app by bytes, flagged ``decisive`` if the remaining usage is within quota.

    Ties are broken by app name in ascending order, with nulls last.
    """
    app, app_bytes = F.col("app"), F.col("bytes")
    top_app = F.min(F.struct(F.bitwise_not(app_bytes), app.isNull(), app, app_bytes))
    hourly_usage = (
        filter_metered_events(events, "id")
        .groupBy("id", hour_start("timestamp").alias("hour_start"), "app")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("id", "hour_start")
        .agg(
            F.sum("bytes").alias("usage"),
            top_app.alias("top"),
            F.count("*").alias("apps"),
        )
    )
    return _filter_over_quota(hourly_usage, users).select(
        "id",
        "hour_start",
        "usage",
        "quota",
        F.col("top.app").alias("top_app"),
        F.col("top.bytes").alias("top_app_bytes"),
        "apps",
        (F.col("usage") - F.col("top.bytes") <= F.col("quota")).alias("decisive"),
    )


def find_breaches_as_of(
    events: DataFrame, users: DataFrame, user_loads: DataFrame
) -> DataFrame:
    """Return user hours that exceeded the quota in effect at the start of the hour, with the load that set it.

    The user table's quota applies until a user's first dated load, and a null quota means no limit. To avoid a
    range join of each hour to all earlier loads, hours and loads are unioned (at most two rows per user and hour)
    and the quota is forward-filled.
    """
    effective_at = F.col("effective_at")
    first_effective_hour = time_bucket_start(
        time_bucket(effective_at, HOUR)
        + (effective_at > hour_start(effective_at)).cast("int"),
        HOUR,
    )
    quota_rule = F.struct("quota", "load_id")
    quota_updates = (
        user_loads.filter(all_not_null("id", "effective_at"))
        .groupBy("id", first_effective_hour.alias("hour_start"))
        .agg(F.max_by(quota_rule, F.struct("effective_at", "load_id")).alias("rule"))
    )
    baseline_quotas = (
        largest_quotas(users)
        .withColumn("load_id", F.lit(None).cast("long"))
        .select("id", quota_rule.alias("rule"))
    )
    forward_fill_window = Window.partitionBy("id").orderBy(
        F.asc_nulls_first("hour_start")
    )
    return (
        compute_hourly_usage(events)
        .unionByName(quota_updates, allowMissingColumns=True)
        .unionByName(baseline_quotas, allowMissingColumns=True)
        .withColumn("rule", F.last("rule", ignorenulls=True).over(forward_fill_window))
        .filter(F.col("usage") > F.col("rule.quota"))
        .select("id", "hour_start", "usage", "rule.*")
    )


def quota_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streak of two or more over-quota hours, to distinguish sustained overuse from one download."""
    dataset = Dataset(spark, data_dir)
    return breach_streaks(dataset.usage_events.read(), dataset.user_metadata.read())


def quota_breach_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per over-quota hour with its top app, so that support can explain the breach to the user."""
    dataset = Dataset(spark, data_dir)
    return breach_apps(dataset.usage_events.read(), dataset.user_metadata.read())


def quota_as_of_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user hours that exceeded the quota in effect at the time.

    The user table holds only the current quota, so using it alone would apply plan changes retroactively.
    """
    dataset = Dataset(spark, data_dir)
    return find_breaches_as_of(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        dataset.user_loads.read(),
    )
