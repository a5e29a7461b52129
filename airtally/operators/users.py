"""Views of the user table, which has no unique constraint and may contain duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.nulls import all_not_null
from airtally.operators.lookup import lookup_join
from airtally.operators.skew import HotKeys


def count_user_rows(users: DataFrame, *columns: str) -> DataFrame:
    """Count the rows per non-null id and any additional ``columns`` as ``copies``."""
    return (
        users.filter(all_not_null("id"))
        .groupBy("id", *columns)
        .agg(F.count("*").alias("copies"))
    )


def largest_quotas(users: DataFrame) -> DataFrame:
    """Return the maximum quota per id, excluding ids without a quota."""
    return (
        users.filter(all_not_null("id", "quota"))
        .groupBy("id")
        .agg(F.max("quota").alias("quota"))
    )


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep one row's email and quota per id: highest quota first, then smallest email, with nulls last in both."""
    quota, email = F.col("quota"), F.col("email")
    sort_key = F.struct(
        quota.isNull(), F.bitwise_not(quota), email.isNull(), email, quota
    )
    return (
        users.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.min(sort_key).alias("kept"))
        .select("id", "kept.email", "kept.quota")
    )


def enrich_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Join each event to every user row with its id, appending name, email and quota to the event columns."""
    return lookup_join(events.filter(all_not_null("id")), users, "id").select(
        *events.columns, "name", "email", "quota"
    )


def match_users(
    events: DataFrame,
    users: DataFrame,
    *extra_columns: str,
    costly: bool = False,
    hot_keys: HotKeys = None
) -> DataFrame:
    """Return the events with a timestamp and a known user, adding the user's row count as ``copies``.

    An event counts once per matching user row. Totals multiply by ``copies`` instead of joining the rows themselves,
    which would fan out quadratically for a hot, heavily duplicated id. The options are passed to ``lookup_join``.
    """
    valid_events = events.filter(all_not_null("timestamp", "id")).select(
        *schemas.EVENT.names, *extra_columns
    )
    return lookup_join(
        valid_events, count_user_rows(users), "id", costly=costly, hot_keys=hot_keys
    )
