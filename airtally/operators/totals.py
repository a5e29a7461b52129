"""Byte totals per antenna, user and app, used as the metrics of the live and hourly layers.

Each event is unpivoted into one row per metric, so all metrics share one scan, one join and one shuffle,
and one state store when streaming. Partial aggregation reduces a hot key to one row per task and period.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import hour_start
from airtally.functions.nulls import all_not_null
from airtally.operators.lookup import fits_broadcast, join_with_defaults, lookup_join
from airtally.operators.users import count_user_rows
from airtally.tables.scratch import with_pushdown_barrier

# The values of the ``type`` column in the metric tables.
ANTENNA_BYTES = "antenna_bytes_total"
USER_BYTES = "user_bytes_total"
APP_BYTES = "app_bytes_total"
EMAIL_BYTES = "email_total_bytes"

KEY_COLUMNS = {ANTENNA_BYTES: "antenna_id", USER_BYTES: "id", APP_BYTES: "app"}
ALL_METRICS = tuple(KEY_COLUMNS)

# The live layer's window duration, and how long it accepts late events after a window ends.
LIVE_WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=1)


def explode_by_metric(
    events: DataFrame, metrics: Collection[str] = ALL_METRICS
) -> DataFrame:
    """Unpivot each event into one row per metric, replacing antenna, user and app with ``type`` and ``id``."""
    metric_structs = ", ".join(
        f"struct('{name}' AS type, {KEY_COLUMNS[name]} AS id)" for name in metrics
    )
    return events.selectExpr(
        f"* EXCEPT ({', '.join(KEY_COLUMNS.values())})",
        f"inline(array({metric_structs}))",
    )


def aggregate_matched_hourly(matched_events: DataFrame) -> DataFrame:
    """Sum bytes per metric key and UTC hour. Events must have a timestamp and their user's row count, ``copies``.

    Antenna and app rows are final. User rows are not weighted by ``copies``, because their weight depends on the
    email and quota that each report groups by.
    """
    return (
        explode_by_metric(
            matched_events.withColumn("timestamp", hour_start("timestamp"))
        )
        .groupBy("timestamp", "id", "type")
        .agg(F.expr(f"sum(bytes * if(type = '{USER_BYTES}', 1, copies)) AS value"))
    )


def _join_user_row_counts(usage: DataFrame, copies: DataFrame) -> DataFrame:
    if not fits_broadcast(copies):
        # Pre-aggregate to shrink the join's shuffle: a user has only a few antennas and apps per hour.
        by_hour = usage.groupBy(
            hour_start("timestamp").alias("timestamp"), *KEY_COLUMNS.values()
        )
        usage = by_hour.agg(F.sum("bytes").alias("bytes"))
    return lookup_join(usage, copies, "id", "left", costly=True)


def compute_hourly_sums(events: DataFrame, users: DataFrame) -> DataFrame:
    """Apply ``aggregate_matched_hourly`` to events with a timestamp and a known user. All reports build on this.

    If the user table is too large to broadcast, events of users with exactly one row in it skip the join.
    """
    usage = events.filter(all_not_null("timestamp", "id")).select(
        "timestamp", *KEY_COLUMNS.values(), "bytes"
    )
    weighted_usage = join_with_defaults(
        usage, count_user_rows(users), "id", {"copies": 1}, _join_user_row_counts
    )
    return aggregate_matched_hourly(weighted_usage.filter(all_not_null("copies")))


def compute_hourly_user_sums(events: DataFrame) -> DataFrame:
    """Sum bytes per user and hour, including unknown users. Sufficient for ``over_quota`` and avoids joining events."""
    return (
        events.filter(all_not_null("timestamp", "id"))
        .groupBy(hour_start("timestamp").alias("timestamp"), "id")
        .agg(F.expr("sum(bytes) AS value"))
        .withColumn("type", F.lit(USER_BYTES))
    )


def join_user_emails(hourly_sums: DataFrame, users: DataFrame) -> DataFrame:
    """Replace each user row in the hourly sums with one row per email of that user."""
    # Each key has one row per hour, so the join is not skewed. Antenna and app rows are unmatched and pass through.
    emails = count_user_rows(users, "email").withColumn("type", F.lit(USER_BYTES))
    return hourly_sums.join(emails, ["id", "type"], "left").selectExpr(
        "timestamp",
        "if(copies IS NULL, id, email) AS id",
        "value * coalesce(copies, 1) AS value",
        f"if(copies IS NULL, type, '{EMAIL_BYTES}') AS type",
    )


def compute_hourly_totals(hourly_sums: DataFrame, users: DataFrame) -> DataFrame:
    """Build the hourly metric table of bytes per antenna, app and email. Users sharing an email keep separate rows.

    If the user table is too large to broadcast, only the per-user sums are shuffled for the join.
    """
    if fits_broadcast(count_user_rows(users, "email")):
        return join_user_emails(hourly_sums, users)
    hourly_sums = with_pushdown_barrier(hourly_sums)
    is_user = F.col("type") == USER_BYTES
    return join_user_emails(hourly_sums.filter(is_user), users).unionByName(
        hourly_sums.filter(~is_user)
    )


def over_quota(hourly_sums: DataFrame, users: DataFrame) -> DataFrame:
    """Build the over-quota table: the hours in which a user's bytes strictly exceed their quota."""
    return (
        hourly_sums.filter(F.col("type") == USER_BYTES)
        .join(count_user_rows(users, "email", "quota"), "id")
        .selectExpr("email", "value * copies AS usage", "quota", "timestamp")
        .filter("usage > quota")
    )
