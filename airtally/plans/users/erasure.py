"""Erasure of users who request deletion from the hourly reports, the user table and the event lake."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from airtally.functions.hours import Hour
from airtally.functions.text import trimmed_lower
from airtally.operators.lookup import fits_broadcast, lookup_join
from airtally.plans.hourly.backfill import backfill, recompute
from airtally.plans.hourly.census import HourlyEventStats, count_events_by_partition
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake
from airtally.tables.growing import TARGET_FILE_BYTES
from airtally.tables.parquet import write_concurrently
from airtally.tables.roles import UserTable
from airtally.tables.scratch import materialize, new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureCounts:
    """Counts of erased and retained events, which sum to the lake's event count before erasure."""

    erased: int
    kept: int


def _join_erasure_requests(
    rows: DataFrame, requested: DataFrame, how: str
) -> DataFrame:
    """Join rows to the erasure requests on normalized id. A left join adds ``erased``, which is true or null."""
    normalized = rows.withColumn("folded_id", trimmed_lower("id"))
    flagged = requested.selectExpr("*", "true AS erased")
    return lookup_join(
        normalized, flagged, "folded_id", how, sized_like=requested
    ).drop("folded_id")


def _sum_event_counts(count_rows: Iterable[Row]) -> int:
    return sum(row["count"] for row in count_rows)


@dataclass(frozen=True)
class _PostErasureLake:
    """A view of the lake that excludes the events of the users being erased."""

    lake: EventLake
    requested: DataFrame

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        return _join_erasure_requests(
            self.lake.read(hours), self.requested, "left_anti"
        )


def erase_users(
    requests: DataFrame, lake: EventLake, users: UserTable, tables: ReportTables
) -> ErasureCounts:
    """Delete the events and user rows whose ``id`` matches a request, ignoring surrounding spaces and ASCII case.

    Only the affected hour partitions are rewritten, and only their reports are recomputed. The lake is rewritten
    last, because a retry uses its events to determine what work remains.

    A single aggregation over the lake finds those hours and supplies the counts for the reports, rewrite and result.
    """
    requested = materialize(
        requests.select(trimmed_lower("id").alias("folded_id")).dropna().distinct(),
        "requests",
    )
    counts_by_tier = {}
    for tier in lake.tiers():
        tier.finish_rewrite()
        flagged = _join_erasure_requests(
            tier.read().select("id", "timestamp", *tier.partition_by), requested, "left"
        )
        counts_by_tier[tier.path] = (
            count_events_by_partition(flagged, "erased")
            .withColumn("folder", tier.folder_column())
            .collect()
        )
    erased_counts = [
        row
        for tier_counts in counts_by_tier.values()
        for row in tier_counts
        if row.erased
    ]
    retained_counts = [
        row
        for tier_counts in counts_by_tier.values()
        for row in tier_counts
        if not row.erased
    ]

    event_hours = {Hour(row.number) for row in erased_counts if row.number is not None}
    affected_hours = (
        event_hours | {Hour.of_folder(row.folder) for row in erased_counts}
    ) - {None}
    exclude_erased = partial(
        _join_erasure_requests, requested=requested, how="left_anti"
    )
    recompute(
        affected_hours,
        _PostErasureLake(lake, requested),
        exclude_erased(users.read()),
        tables,
        HourlyEventStats(retained_counts),
    )
    users.erase(exclude_erased)
    # Repartitioning to the target file size is only needed when the join shuffles the events.
    file_bytes = None if fits_broadcast(requested) else TARGET_FILE_BYTES
    for tier in lake.tiers():
        tier_counts = counts_by_tier[tier.path]
        affected_partitions = {row.folder for row in tier_counts if row.erased}
        num_erased = _sum_event_counts(row for row in tier_counts if row.erased)
        num_before = _sum_event_counts(
            row for row in tier_counts if row.folder in affected_partitions
        )
        tier.rewrite(
            affected_partitions, exclude_erased, -num_erased, file_bytes, num_before
        )

    result = ErasureCounts(
        erased=_sum_event_counts(erased_counts), kept=_sum_event_counts(retained_counts)
    )
    log.info("%s", result)
    return result


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake, user table and hourly reports, erase users from all three, and return the lake's events.

    Pending user loads with a null email serve as the erasure requests.
    """
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "erasure")
    warehouse = FolderWarehouse(spark, storage)
    lake = EventLake(spark, storage)
    users = warehouse.users()
    tables = ReportTables.named(warehouse)
    write_concurrently(
        spark,
        partial(lake.append, dataset.usage_events.read()),
        partial(users.replace, dataset.user_metadata.read()),
    )
    backfill(lake, users.read(), tables)
    erase_users(dataset.user_loads.read().filter("email IS NULL"), lake, users, tables)
    return lake.read()
