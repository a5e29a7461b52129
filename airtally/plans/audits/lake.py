"""Data quality audits for lake events, including rows dropped or duplicated by the join to the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import HOUR, time_bucket, time_bucket_start
from airtally.functions.nulls import coalesce_zero, all_not_null, sum_or_zero
from airtally.functions.text import trimmed_lower
from airtally.sources.dataset import Dataset


def hour_profile(events: DataFrame) -> DataFrame:
    """Count events, duplicates, users and invalid fields for all 24 hours of every UTC date that has events.

    Empty hours are zero-filled. Events with a null timestamp are grouped into one row with a null ``hour_start``.
    """
    quality_checks = {
        "null_ids": F.col("id").isNull(),
        "null_antennas": F.col("antenna_id").isNull(),
        "null_apps": F.col("app").isNull(),
        "null_bytes": F.col("bytes").isNull(),
        "negative_bytes": F.col("bytes") < 0,
    }
    row_count = F.col("count")
    count_columns = ["events", "repeats", "users", *quality_checks]
    hourly_counts = (
        events.groupBy(*schemas.EVENT.names)
        .count()
        .groupBy(time_bucket("timestamp", HOUR).alias("hour"))
        .agg(
            F.sum(row_count).alias("events"),
            F.sum(row_count - 1).alias("repeats"),
            F.count_distinct("id").alias("users"),
            *(
                sum_or_zero(F.when(is_invalid, row_count)).alias(name)
                for name, is_invalid in quality_checks.items()
            ),
        )
    )
    first_hour_of_day = F.col("hour") - F.pmod("hour", F.lit(24))
    is_same_hour = F.col("hour").eqNullSafe(F.col("shown"))
    return (
        hourly_counts.withColumn(
            "shown",
            F.explode_outer(F.sequence(first_hour_of_day, first_hour_of_day + 23)),
        )
        .groupBy(time_bucket_start(F.col("shown"), HOUR).alias("hour_start"))
        .agg(
            *(
                sum_or_zero(F.when(is_same_hour, F.col(name))).alias(name)
                for name in count_columns
            )
        )
    )


def find_unmatched_users(
    events: DataFrame, users: DataFrame, user_loads: DataFrame
) -> DataFrame:
    """Aggregate traffic for each id missing from the user table and classify the likely ``cause``.

    The cause is ``no_id``, ``pending`` (not yet loaded), ``misspelt`` (matches a stored id after trimming and
    lowercasing), or otherwise ``unknown``.
    """
    known_ids = users.select("id").distinct().withColumn("stored", F.lit(True))
    pending_ids = user_loads.select("id").distinct().withColumn("waiting", F.lit(True))
    normalized_ids = (
        users.select(trimmed_lower("id").alias("folded"))
        .distinct()
        .withColumn("similar", F.lit(True))
    )
    cause = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "no_id")
        .when(F.col("waiting"), "pending")
        .when(F.col("similar"), "misspelt")
        .otherwise("unknown")
    )
    return (
        events.groupBy("id")
        .agg(
            F.count("*").alias("events"),
            sum_or_zero("bytes").alias("total_bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        # Spark would push an anti join below the aggregation, where one task sorts all events of the most skewed id.
        .join(known_ids, "id", "left")
        .filter(F.isnull("stored"))
        .join(pending_ids, "id", "left")
        .join(normalized_ids, trimmed_lower("id") == F.col("folded"), "left")
        .select(
            "id",
            cause.alias("cause"),
            "events",
            "total_bytes",
            "first_seen",
            "last_seen",
        )
    )


def inflation(users: DataFrame, events: DataFrame) -> DataFrame:
    """Each id that is stored more than once, with the bytes that its extra rows add to the totals."""
    duplicate_users = (
        users.filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("user_rows"),
            F.count_distinct(F.struct("name", "email", "quota")).alias("variants"),
        )
        .filter(F.col("user_rows") > 1)
    )
    traffic = (
        events.filter(all_not_null("timestamp"))
        .groupBy("id")
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("true_bytes"))
    )
    return (
        duplicate_users.join(traffic, "id", "left")
        .withColumns({name: coalesce_zero(name) for name in ("events", "true_bytes")})
        .withColumn("excess_bytes", F.col("true_bytes") * (F.col("user_rows") - 1))
    )


def lake_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality profile of the lake, with one row per hour.

    Check it before relying on an hour's reports: it shows empty hours, duplicate events and missing fields.
    """
    return hour_profile(Dataset(spark, data_dir).usage_events.read())


def unmatched_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per id that has events but no user row, with its bytes and the likely cause.

    The metric tables exclude these events, so they represent unbilled usage.
    """
    dataset = Dataset(spark, data_dir)
    return find_unmatched_users(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        dataset.user_loads.read(),
    )


def repeated_user_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicated user id, with the bytes by which its duplicates overstate the totals.

    The metric tables count an event once per matching user row, so these are the ids to deduplicate.
    """
    dataset = Dataset(spark, data_dir)
    return inflation(dataset.user_metadata.read(), dataset.usage_events.read())
