"""Serving layer: one usage table with batch totals up to the hourly job's progress and live totals after that."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import hour_start, utc_date
from airtally.functions.hours import Hour
from airtally.functions.nulls import sum_or_zero
from airtally.operators.totals import EMAIL_BYTES, USER_BYTES
from airtally.operators.users import count_user_rows
from airtally.plans.hourly.backfill import backfill
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake
from airtally.streaming.runner import StreamOptions
from airtally.streaming.usage import run_usage_stream
from airtally.tables.parquet import PartitionedTable
from airtally.tables.scratch import new_scratch_dir
from airtally.tables.warehouse import LIVE_TABLE, FolderWarehouse


def _aggregate_live_by_email(live_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate live totals by hour, splitting each user's bytes evenly across their user rows, keyed by email."""
    hourly_totals = live_totals.groupBy(
        hour_start("timestamp").alias("timestamp"), "id", "type"
    ).agg(F.sum("value").alias("value"))
    email_weights = count_user_rows(users, "email").join(
        count_user_rows(users).withColumnRenamed("copies", "all_copies"), "id"
    )
    # Each key has one row per hour, so hot keys do not skew the join. Antenna and app rows pass through unmatched.
    joined = hourly_totals.join(
        email_weights.withColumn("type", F.lit(USER_BYTES)), ["id", "type"], "left"
    )
    return joined.filter(f"copies IS NOT NULL OR type != '{USER_BYTES}'").selectExpr(
        "timestamp",
        "if(copies IS NULL, id, email) AS id",
        "if(copies IS NULL, value, value * copies div all_copies) AS value",
        f"if(copies IS NULL, type, '{EMAIL_BYTES}') AS type",
    )


def build_serving_usage(
    batch_totals: DataFrame, live_totals: DataFrame, users: DataFrame, boundary: Hour
) -> DataFrame:
    """Return hourly bytes per antenna, app or email, using batch totals before ``boundary`` and live totals from then on.

    Users who share an email are summed. ``layer`` identifies the source, and ``day_value`` is the running total since
    UTC midnight across both layers. Live rows for users no longer in the user table have no email and are dropped.
    """
    batch_layer = batch_totals.filter(F.col("timestamp") < boundary.start).withColumn(
        "layer", F.lit("batch")
    )
    live_layer = _aggregate_live_by_email(
        live_totals.filter(F.col("timestamp") >= boundary.start), users
    ).withColumn("layer", F.lit("live"))
    day_to_date_window = Window.partitionBy(
        "type", "id", utc_date("timestamp")
    ).orderBy("timestamp")
    return (
        batch_layer.unionByName(live_layer)
        .groupBy("timestamp", "id", "type", "layer")
        .agg(sum_or_zero("value").alias("value"))
        .select(
            *schemas.METRIC.names,
            "layer",
            F.sum("value").over(day_to_date_window).alias("day_value"),
        )
    )


def refresh_serving_table(
    batch_totals: DataFrame,
    live_totals: DataFrame,
    users: DataFrame,
    boundary: Hour,
    path: str,
    since: Hour | None = None,
) -> DataFrame:
    """Write the result of ``build_serving_usage`` partitioned by UTC date, and return the table.

    If ``since`` is given, only that hour's date and later dates are read and overwritten.
    """
    first_day = None if since is None else Hour.of(*since.fields[:3], 0)
    if first_day is not None:
        batch_totals, live_totals = (
            df.filter(F.col("timestamp") >= first_day.start)
            for df in (batch_totals, live_totals)
        )
    serving_usage = build_serving_usage(
        batch_totals, live_totals, users, boundary
    ).withColumn("date", utc_date("timestamp"))
    table = PartitionedTable(users.sparkSession, path, serving_usage.schema, ["date"])
    partitions_to_replace = first_day and {
        partition
        for partition in table.folders()
        if partition >= f"date={first_day}".partition("T")[0]
    }
    table.replace(serving_usage, partitions_to_replace)
    return table.read().drop("date")


def usage_serving_job(
    spark: SparkSession, data_dir: str, boundary: str = "2024-03-05T09:00:00Z"
) -> DataFrame:
    """Run the streaming job, backfill the hourly reports up to ``boundary``, and combine both in the serving table."""
    dataset = Dataset(spark, data_dir)
    storage_dir = new_scratch_dir(spark, "serving")
    first_live_hour = Hour.parse(boundary)
    warehouse = FolderWarehouse(spark, storage_dir)
    users = dataset.user_metadata.read()
    live_table = warehouse.windows(LIVE_TABLE, schemas.METRIC)
    report_tables = ReportTables.named(warehouse, over_quota=None)
    run_usage_stream(
        dataset.device_messages,
        dataset.user_metadata,
        live_table,
        storage_dir,
        StreamOptions.backlog(dataset.device_messages),
    )
    backfill(
        EventLake(spark, storage_dir), users, report_tables, before=first_live_hour
    )
    return refresh_serving_table(
        report_tables.totals.read(),
        live_table.read(),
        users,
        first_live_hour,
        f"{storage_dir}/served_usage",
    )
