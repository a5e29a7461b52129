"""Account resolution: group user ids that are connected by current or historical emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.nulls import all_not_null, sum_or_zero
from airtally.functions.text import trimmed_lower
from airtally.operators.graph import with_component
from airtally.operators.lookup import lookup_join
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize


def _build_email_edges(user_emails: DataFrame) -> DataFrame:
    """Build an edge from each id to the smallest id with the same email.

    A widely shared placeholder email then produces a star graph instead of a quadratic number of edges.
    """
    normalized_emails = user_emails.select(
        "id", trimmed_lower("email").alias("email")
    ).filter(F.col("email") != "")
    shared_emails = (
        normalized_emails.groupBy("email")
        .agg(F.min("id").alias("target"), F.max("id").alias("largest"))
        .filter(F.col("target") != F.col("largest"))
        .select("email", "target")
    )
    return lookup_join(normalized_emails, shared_emails, "email").select(
        F.col("id").alias("source"), "target"
    )


def resolve_accounts(
    users: DataFrame, user_loads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each user id with its account's id (the smallest connected id), user count and total bytes."""
    user_emails = (
        users.select("id", "email")
        .union(user_loads.select("id", "email"))
        .filter(all_not_null("id"))
    )
    bytes_by_user = events.groupBy("id").agg(F.sum("bytes").alias("bytes"))
    vertices = user_emails.select("id").distinct().join(bytes_by_user, "id", "left")
    members = with_component(
        vertices, "id", _build_email_edges(user_emails)
    ).withColumnRenamed("component", "account_id")
    members = materialize(members, "account-members")
    account_totals = members.groupBy("account_id").agg(
        F.count("*").alias("account_users"), sum_or_zero("bytes").alias("account_bytes")
    )
    # Most accounts have a single id whose row already holds the totals, so only multi-user accounts are joined.
    multi_user_totals = account_totals.filter(F.col("account_users") > 1)
    return lookup_join(members, multi_user_totals, "account_id", "left").select(
        "id",
        "account_id",
        F.coalesce("account_users", F.lit(1)).alias("account_users"),
        F.coalesce("account_bytes", "bytes", F.lit(0)).alias("account_bytes"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user id with the account linked by shared emails, and that account's user count and bytes.

    A customer with many ids can stay under each id's quota and still have high total usage.
    """
    dataset = Dataset(spark, data_dir)
    return resolve_accounts(
        dataset.user_metadata.read(),
        dataset.user_loads.read(),
        dataset.usage_events.read(),
    )
