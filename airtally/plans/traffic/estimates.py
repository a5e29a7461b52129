"""Approximate traffic metrics, based on sketches whose size does not grow with traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import utc_date
from airtally.functions.nulls import all_not_null
from airtally.operators.lookup import lookup_join
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import PartitionedTable
from airtally.tables.scratch import materialize, new_scratch_dir

# 2**13 registers: at most 8 kB per sketch, and a standard error of about 1.1%.
SKETCH_BITS = 13
# A quantile's rank error is at most about 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog ``sketch`` of user ids per antenna and UTC date."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS)
    return (
        events.filter(all_not_null("timestamp", "id", "antenna_id"))
        .groupBy("antenna_id", utc_date("timestamp").alias("usage_date"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per antenna and date, with subtotals and a grand total (rolled-up dimensions are null)."""
    return sketches.cube("antenna_id", "usage_date").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
    )


def bytes_quantiles(events: DataFrame) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles of bytes per event, by app and UTC date."""
    approx_quantiles = F.percentile_approx(
        "bytes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(all_not_null("timestamp", "bytes"))
        .groupBy("app", utc_date("timestamp").alias("usage_date"))
        .agg(
            F.count("*").alias("events"),
            F.min("bytes").alias("min_bytes"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max("bytes").alias("max_bytes"),
        )
    )


def heavy_users(events: DataFrame, one_part_in: int = 1000) -> DataFrame:
    """Return users who account for at least ``1 / one_part_in`` of a UTC date's bytes, excluding refunds.

    Partial aggregates per user and date are already much smaller than the events, so the result is computed exactly.
    """
    user_daily_totals = (
        events.filter(all_not_null("timestamp", "id") & (F.col("bytes") > 0))
        .groupBy(utc_date("timestamp").alias("usage_date"), "id")
        .agg(F.sum("bytes").alias("estimated_bytes"))
    )
    user_daily_totals = materialize(user_daily_totals, "user-days")
    daily_totals = materialize(
        user_daily_totals.groupBy("usage_date").agg(
            F.sum("estimated_bytes").alias("day_bytes")
        ),
        "days",
    )
    is_heavy_user = F.col("estimated_bytes").cast(
        "decimal(20, 0)"
    ) * one_part_in >= F.col("day_bytes")
    return lookup_join(user_daily_totals, daily_totals, "usage_date").filter(
        is_heavy_user
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist user sketches and estimate distinct users from them per antenna and date, including subtotals.

    Sketches are mergeable, so coarser aggregations do not need to rescan the events.
    """
    sketches = build_user_sketches(Dataset(spark, data_dir).usage_events.read())
    table = PartitionedTable(
        spark, new_scratch_dir(spark, "user-sketches"), sketches.schema, ["usage_date"]
    )
    table.replace(sketches)
    return estimate_active_users(table.read())


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of bytes per event for each app and UTC date, without sorting the events."""
    return bytes_quantiles(Dataset(spark, data_dir).usage_events.read())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who account for at least 0.1% of a UTC date's bytes, enough to affect the whole network."""
    return heavy_users(Dataset(spark, data_dir).usage_events.read())
