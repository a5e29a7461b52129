"""Event counts by partition and event-time hour, used to find stale hours and the partitions holding their events."""

from collections import Counter, defaultdict
from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, Row

from airtally.functions.clock import HOUR, time_bucket
from airtally.functions.hours import Hour, in_hours
from airtally.schemas import HOUR_COLUMNS
from airtally.sources.lake import EventSource
from airtally.tables.roles import SourceCounts


def count_events_by_partition(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events by partition columns, event-time hour (``number``) and any extra grouping keys."""
    return events.groupBy(
        *HOUR_COLUMNS, time_bucket("timestamp", HOUR).alias("number"), *extra_keys
    ).count()


class HourlyEventStats:
    """Per-hour statistics built from ``count_events_by_partition`` rows. Holds only a few counts per hour."""

    def __init__(self, count_rows: Collection[Row]) -> None:
        self._cells = count_rows
        self.timed: Counter[Hour] = Counter()
        self._filed: Counter[Hour | None] = Counter()
        self._misfiled: Counter[Hour | None] = Counter()
        self._folders: defaultdict[Hour, set[Hour | None]] = defaultdict(set)
        for row in count_rows:
            partition = self._folder_of(row)
            event_hour = row.number
            count = row["count"]
            self._filed[partition] += count
            if event_hour is not None:
                self.timed[Hour(event_hour)] += count
                self._folders[Hour(event_hour)].add(partition)
                if partition != Hour(event_hour):
                    self._misfiled.update({partition: count, Hour(event_hour): count})

    @classmethod
    def of(cls, events: DataFrame) -> Self:
        """Compute the statistics in a single scan of the timestamp and partition columns."""
        return cls(count_events_by_partition(events).collect())

    def within(self, hours: Collection[Hour]) -> Self:
        """Return the statistics for only the given hours' partitions."""
        selected_hours = set(hours)
        return type(self)(
            [row for row in self._cells if self._folder_of(row) in selected_hours]
        )

    def hours(self) -> set[Hour]:
        """Return the hours that have events, either by event time or by partition."""
        return {*self.timed, *self._filed} - {None}

    def hours_with_misfiled_events(self) -> set[Hour]:
        """Return the hours whose partition holds another hour's events, or whose events are in another partition."""
        return set(self._misfiled) - {None}

    def bases(self, hours: Collection[Hour]) -> dict[Hour, SourceCounts]:
        """Return each hour's source counts, for reports that assign events to hours by event time."""
        return {
            hour: SourceCounts(self._filed[hour], self._misfiled[hour])
            for hour in hours
        }

    def events(self, lake: EventSource, hours: Collection[Hour]) -> DataFrame:
        """Read the events with timestamps in the given hours, pruning to the partitions known to contain them."""
        partitions = set().union(*(self._folders[hour] for hour in hours))
        events = lake.read(None if None in partitions else partitions)
        return events.filter(in_hours("timestamp", hours)) if self._misfiled else events

    @staticmethod
    def _folder_of(row: Row) -> Hour | None:
        return Hour.named_by(row[name] for name in HOUR_COLUMNS)
