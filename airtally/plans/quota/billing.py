"""Monthly statements of usage and overage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import utc_date
from airtally.functions.nulls import sum_or_zero
from airtally.operators.usage import compute_hourly_usage
from airtally.operators.users import deduplicate_users
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import PartitionedTable
from airtally.tables.scratch import new_scratch_dir

BILLING_ZONE = "America/Sao_Paulo"


def compute_monthly_statements(
    events: DataFrame, users: DataFrame, zone: str = BILLING_ZONE
) -> DataFrame:
    """Return one row per known user and month. Each hour is billed to the month it starts in, in time zone ``zone``."""
    billing_month = F.trunc(utc_date(F.from_utc_timestamp("hour_start", zone)), "month")
    is_breach = F.col("usage") > F.col("quota")
    return (
        compute_hourly_usage(events)
        .join(deduplicate_users(users), "id")
        .groupBy("id", billing_month.alias("billing_month"), "email", "quota")
        .agg(
            F.sum("usage").alias("total_bytes"),
            F.count("*").alias("active_hours"),
            F.count_if(is_breach).alias("breach_hours"),
            sum_or_zero(F.when(is_breach, F.col("usage") - F.col("quota"))).alias(
                "excess_bytes"
            ),
        )
    )


def store_statements(
    events: DataFrame, users: DataFrame, path: str, zone: str = BILLING_ZONE
) -> DataFrame:
    """Write the statements partitioned by month, overwriting existing ones, and read them back."""
    statements = compute_monthly_statements(events, users, zone)
    table = PartitionedTable(
        events.sparkSession, path, statements.schema, ["billing_month"]
    )
    table.replace(statements)
    return table.read()


def monthly_user_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return billing statements per user and month: total bytes, hours over quota, and excess bytes."""
    dataset = Dataset(spark, data_dir)
    return store_statements(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        new_scratch_dir(spark, "statements"),
    )
