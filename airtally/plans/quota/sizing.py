"""Quota right-sizing: suggest one of the existing quotas for each user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.nulls import coalesce_zero, all_not_null
from airtally.operators.sequence import magnitude_bucket
from airtally.operators.usage import compute_hourly_usage
from airtally.operators.users import largest_quotas
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize

COVERAGE_PERCENT = 95
MAX_LISTED_PLANS = 256


def _suggest_from_list(user_stats: DataFrame, plans: list[int]) -> DataFrame:
    eligible_plans = F.filter(
        F.lit(plans).cast("array<long>"), lambda plan: plan >= F.col("p95_usage")
    )
    return user_stats.withColumn("suggested_quota", F.array_min(eligible_plans))


def _suggest_from_table(user_stats: DataFrame, plans: DataFrame) -> DataFrame:
    """Match p95 usage to plans by sorting both within magnitude buckets (a few thousand for 64-bit values)."""
    user_stats = materialize(user_stats, "needed-quotas")
    bucketed = (
        plans.withColumn("p95_usage", F.col("plan"))
        .unionByName(
            user_stats.select("p95_usage").dropna().distinct(), allowMissingColumns=True
        )
        .withColumn("band", magnitude_bucket("p95_usage"))
    )
    higher_buckets_window = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_plan_by_bucket = bucketed.groupBy("band").agg(
        F.min(F.min("plan")).over(higher_buckets_window).alias("above_band")
    )
    suggestions = (
        bucketed.withColumn(
            "in_band",
            F.min("plan").over(Window.partitionBy("band").orderBy(F.desc("p95_usage"))),
        )
        .filter(F.col("plan").isNull())
        .join(next_plan_by_bucket, "band")
        .select(
            "p95_usage", F.coalesce("in_band", "above_band").alias("suggested_quota")
        )
    )
    return user_stats.join(suggestions, "p95_usage", "left").select(
        *user_stats.columns, "suggested_quota"
    )


def right_sizes(
    events: DataFrame, users: DataFrame, max_listed_plans: int = MAX_LISTED_PLANS
) -> DataFrame:
    """For each user with a quota, return the p95 usage over active hours and the smallest quota that covers it.

    The distinct quotas are normally a short price list that is collected to the driver. If there are more than
    ``max_listed_plans``, they are matched as a DataFrame instead.
    """
    user_window = Window.partitionBy("id")
    p95_usage = (
        compute_hourly_usage(events)
        .withColumns(
            {
                "rank": F.row_number().over(user_window.orderBy("usage")),
                "active_hours": F.count("*").over(user_window),
            }
        )
        .filter(F.col("rank") == F.ceil(F.col("active_hours") * COVERAGE_PERCENT / 100))
    )
    user_stats = (
        largest_quotas(users)
        .join(p95_usage, "id", "left")
        .select(
            "id",
            "quota",
            coalesce_zero("active_hours").alias("active_hours"),
            F.col("usage").alias("p95_usage"),
        )
    )
    plans = (
        users.filter(all_not_null("quota"))
        .select(F.col("quota").alias("plan"))
        .distinct()
    )
    collected_plans = [plan for (plan,) in plans.take(max_listed_plans + 1)]
    if len(collected_plans) > max_listed_plans:
        return _suggest_from_table(user_stats, plans)
    return _suggest_from_list(user_stats, collected_plans)


def quota_right_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with a quota, suggesting the smallest plan that covers 95% of their active hours."""
    dataset = Dataset(spark, data_dir)
    return right_sizes(dataset.usage_events.read(), dataset.user_metadata.read())
