"""Hourly reports on validated input: invalid events are quarantined, and events and users are deduplicated."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import HOUR, time_bucket
from airtally.functions.hours import Hour
from airtally.functions.nulls import sum_or_zero
from airtally.operators.lookup import (
    fits_broadcast,
    join_with_defaults,
    lookup_join,
    needs_fact_keys,
)
from airtally.operators.totals import aggregate_matched_hourly
from airtally.operators.users import deduplicate_users
from airtally.plans.hourly.job import report_repeated_users
from airtally.plans.hourly.reports import ReportTables
from airtally.session import PARQUET_CODEC, get_compression_codec, session_settings
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version, write_concurrently
from airtally.tables.roles import SourceCounts
from airtally.tables.scratch import materialize, repartition_by_size, new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationCounts:
    """Row counts by validation outcome. The three counts sum to the number of input rows."""

    accepted: int
    repeated: int
    rejected: int


def _validation_error() -> Column:
    """Return an event's first field-level validation error, or null if there is none."""
    null_checks = (F.when(F.isnull(name), f"no_{name}") for name in schemas.EVENT.names)
    return F.coalesce(*null_checks, F.when(F.col("bytes") < 0, "negative_bytes"))


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, count their ``occurrences``, and materialize the result.

    Partitioning by antenna and hour also co-locates most of a user's events for that hour, so the rows compress
    well and can be pre-aggregated within a task.
    """
    spark = events.sparkSession
    bucketed = events.select(
        *schemas.EVENT.names, time_bucket("timestamp", HOUR).alias("hour_number")
    )
    repartitioned = repartition_by_size(
        bucketed, "antenna_id", "hour_number", sized_like=events
    )
    distinct_events = (
        repartitioned.groupBy(*bucketed.columns)
        .agg(F.count("*").alias("occurrences"))
        .drop("hour_number")
    )
    with session_settings(spark, {PARQUET_CODEC: get_compression_codec(spark)}):
        return materialize(distinct_events, "distinct-events")


def _join_known_users(events: DataFrame, known: DataFrame) -> DataFrame:
    joined = lookup_join(events, known, "id", "left")
    return joined if fits_broadcast(known) else materialize(joined, "judged-events")


def _count_aggregates() -> tuple[Column, Column]:
    """Return aggregates that count distinct ``events`` and input ``rows`` before deduplication."""
    return F.count("*").alias("events"), sum_or_zero("occurrences").alias("rows")


def _get_hourly_counts_and_ids(
    distinct_events: DataFrame, with_ids: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Compute counts per hour ``number`` and, optionally, the distinct user ids, in a single scan."""
    bucketed = distinct_events.withColumn("number", time_bucket("timestamp", HOUR))
    if not with_ids:
        return bucketed.groupBy("number").agg(*_count_aggregates()), None
    grouped = bucketed.groupingSets([["number"], ["id"]], "number", "id")
    counts = materialize(
        grouped.agg(*_count_aggregates(), (F.grouping("id") == 1).alias("is_hour")),
        "hours-and-ids",
    )
    return counts.filter("is_hour").drop("id", "is_hour"), counts.filter(
        "NOT is_hour"
    ).select("id")


def validate_events(events: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct event with its number of ``occurrences`` and, if invalid, a rejection ``reason``.

    The second DataFrame counts ``events`` and input ``rows`` per hour ``number``, including invalid ones.
    Both inputs are read once and materialized, so all consumers see the same validation results.
    """
    distinct_events = _deduplicate_events(events)
    known_users = materialize(
        users.selectExpr("id", "true AS known").distinct(), "known-users"
    )
    hourly_counts, user_ids = _get_hourly_counts_and_ids(
        distinct_events, with_ids=needs_fact_keys(known_users)
    )
    joined = join_with_defaults(
        distinct_events,
        known_users,
        "id",
        {"known": True},
        _join_known_users,
        fact_keys=user_ids,
    )
    reason = F.coalesce(_validation_error(), F.when(F.isnull("known"), "unknown_user"))
    return (
        joined.select(*distinct_events.columns, reason.alias("reason")),
        hourly_counts,
    )


def run_validated(
    events: DataFrame,
    users: DataFrame,
    tables: ReportTables,
    storage_dir: str,
    hour: Hour | None = None,
) -> ValidationCounts:
    """Report the accepted events, and keep the others in ``<storage>/rejected_events``. Each is judged once.

    If the events are the folder of one ``hour``, only that hour is replaced, whatever their times say. Otherwise
    all hours are in which their times lie.
    """
    validated_events, hourly_counts = validate_events(events, users)
    is_valid = F.isnull("reason")
    count_rows = hourly_counts.collect()
    rows_by_hour = Counter({hour: 0} if hour else {})
    for row in count_rows:
        if hour or row.number is not None:
            rows_by_hour[hour or Hour(row.number)] += row.rows

    rejected_counts = (
        publish_version(
            validated_events.filter(~is_valid), f"{storage_dir}/rejected_events"
        )
        .agg(*_count_aggregates())
        .first()
    )
    hourly_totals = aggregate_matched_hourly(
        validated_events.filter(is_valid).withColumn("copies", F.lit(1))
    )
    write_concurrently(
        events.sparkSession,
        partial(
            tables.store,
            hourly_totals,
            deduplicate_users(users),
            {
                source_hour: SourceCounts(row_count)
                for source_hour, row_count in rows_by_hour.items()
            },
        ),
        partial(report_repeated_users, users, storage_dir),
    )
    validation_counts = ValidationCounts(
        accepted=sum(row.events for row in count_rows) - rejected_counts.events,
        repeated=sum(row.rows - row.events for row in count_rows)
        - (rejected_counts.rows - rejected_counts.events),
        rejected=rejected_counts.rows,
    )
    log.info("%s", validation_counts)
    return validation_counts


def validated_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return both hourly tables, built from valid, deduplicated events and deduplicated users.

    Unlike in the standard hourly job, duplicate messages or user rows do not affect the results.
    """
    dataset = Dataset(spark, data_dir)
    storage_dir = new_scratch_dir(spark, "validated")
    tables = ReportTables.named(FolderWarehouse(spark, storage_dir))
    run_validated(
        dataset.usage_events.read(), dataset.user_metadata.read(), tables, storage_dir
    )
    return tables.read()
