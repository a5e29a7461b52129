"""Usage and breach metrics for each quota plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.nulls import sum_or_zero
from airtally.operators.usage import compute_hourly_usage
from airtally.operators.users import largest_quotas
from airtally.sources.dataset import Dataset


def plan_utilisation(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return total, active and breaching user counts per quota, with the corresponding hours and bytes.

    A user with multiple quotas in the user table is counted under the largest.
    """
    is_breach = F.col("usage") > F.col("quota")
    user_aggregates = {
        "active_hours": F.count("usage"),
        "breach_hours": F.count_if(is_breach),
        "total_bytes": sum_or_zero("usage"),
        "excess_bytes": sum_or_zero(F.when(is_breach, F.col("usage") - F.col("quota"))),
    }
    return (
        largest_quotas(users)
        .join(compute_hourly_usage(events), "id", "left")
        .groupBy("id", "quota")
        .agg(*(measure.alias(name) for name, measure in user_aggregates.items()))
        .groupBy("quota")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("active_hours") > 0).alias("active_users"),
            F.count_if(F.col("breach_hours") > 0).alias("breaching_users"),
            *(F.sum(name).alias(name) for name in user_aggregates),
        )
    )


def quota_plan_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and breaches per quota size, to identify undersized and oversized plans."""
    dataset = Dataset(spark, data_dir)
    return plan_utilisation(dataset.usage_events.read(), dataset.user_metadata.read())
