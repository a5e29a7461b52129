"""Output tables for the hourly reports: byte totals and over-quota users."""

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.operators.lookup import fits_broadcast
from airtally.operators.totals import (
    USER_BYTES,
    compute_hourly_sums,
    compute_hourly_totals,
    compute_hourly_user_sums,
    over_quota,
    join_user_emails,
)
from airtally.tables.parquet import write_concurrently
from airtally.tables.roles import SourceCounts, HourlyTable
from airtally.tables.scratch import cached
from airtally.tables.warehouse import HOURLY_TABLE, OVER_QUOTA_TABLE, Warehouse


@dataclass(frozen=True)
class ReportTables:
    """Target tables for the hourly reports. A report whose table is ``None`` is not computed."""

    totals: HourlyTable | None = None
    over_quota: HourlyTable | None = None

    @classmethod
    def named(
        cls,
        warehouse: Warehouse,
        totals: str | None = HOURLY_TABLE,
        over_quota: str | None = OVER_QUOTA_TABLE,
    ) -> Self:
        """Look up the report tables in a warehouse by name."""
        return cls(
            warehouse.hourly(totals, schemas.METRIC) if totals else None,
            warehouse.hourly(over_quota, schemas.OVER_QUOTA) if over_quota else None,
        )

    def bases(self, hours: Collection[Hour]) -> dict[Hour, SourceCounts]:
        """Return the stored source counts for the given hours, where all tables have the hour and their counts match."""
        return dict(
            set.intersection(
                *(set(table.bases(hours).items()) for table in self._tables if table)
            )
        )

    def lacking(self, source_counts: Mapping[Hour, SourceCounts]) -> Self:
        """Return only the tables in which any of these hours is missing or has different source counts."""
        return type(self)(
            *(
                table if table and table.bases(source_counts) != source_counts else None
                for table in self._tables
            )
        )

    def report(
        self,
        events: DataFrame,
        users: DataFrame,
        source_counts: Mapping[Hour, SourceCounts],
    ) -> None:
        """Compute the reports from the events and overwrite the hours in ``source_counts``."""
        self.store(
            (
                compute_hourly_sums(events, users)
                if self.totals
                else compute_hourly_user_sums(events)
            ),
            users,
            source_counts,
        )

    def store(
        self,
        hourly_sums: DataFrame,
        users: DataFrame,
        source_counts: Mapping[Hour, SourceCounts],
    ) -> None:
        """Write the reports as ``report`` does, but from hourly sums, which are computed once for both tables."""
        if self.totals and self.over_quota:
            self._store_both(hourly_sums, users, source_counts)
        elif self.totals:
            self.totals.replace_hours(
                compute_hourly_totals(hourly_sums, users), source_counts
            )
        elif self.over_quota:
            self.over_quota.replace_hours(over_quota(hourly_sums, users), source_counts)

    def read(self) -> DataFrame:
        """Union both tables as metric rows with a ``quota`` column. Over-quota rows use their table name as ``type``."""
        over_quota_metrics = self.over_quota.read().selectExpr(
            "timestamp",
            "email AS id",
            "usage AS value",
            f"'{OVER_QUOTA_TABLE}' AS type",
            "quota",
        )
        return self.totals.read().unionByName(
            over_quota_metrics, allowMissingColumns=True
        )

    def _store_both(
        self,
        hourly_sums: DataFrame,
        users: DataFrame,
        source_counts: Mapping[Hour, SourceCounts],
    ) -> None:
        """Write both reports, joining only per-user sums to the user table and sharing the shuffle if one is needed."""
        spark = hourly_sums.sparkSession
        is_user_metric = F.col("type") == USER_BYTES
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with cached(hourly_sums), ExitStack() as stack:
            user_sums = hourly_sums.filter(is_user_metric)
            if not fits_broadcast(users):
                user_sums = stack.enter_context(
                    cached(user_sums.repartition(num_partitions, "id"))
                )
            totals = join_user_emails(user_sums, users).unionByName(
                hourly_sums.filter(~is_user_metric)
            )
            write_concurrently(
                spark,
                partial(self.totals.replace_hours, totals, source_counts),
                partial(
                    self.over_quota.replace_hours,
                    over_quota(user_sums, users),
                    source_counts,
                ),
            )

    @property
    def _tables(self) -> tuple[HourlyTable | None, HourlyTable | None]:
        return self.totals, self.over_quota
