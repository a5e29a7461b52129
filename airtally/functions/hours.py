"""The UTC hour, which is the batch layer's unit of work, and predicates for filtering by hour."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.clock import EPOCH, HOUR, SECOND
from airtally.schemas import HOUR_COLUMNS

# The Gregorian calendar repeats every 400 years. Counting whole cycles separately supports hours beyond the
# year 9999, which a faulty device clock can produce but ``datetime`` cannot represent.
_CYCLE_YEARS = 400
_CYCLE_HOURS = 146_097 * 24

_SECONDS_PER_HOUR = HOUR // SECOND
_MAX_SCAN_RANGES = 16


@dataclass(frozen=True, order=True)
class Hour:
    """A UTC hour, represented as the number of hours since the epoch."""

    number: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Return the hour containing an ISO 8601 timestamp. One without a UTC offset is rejected as ambiguous."""
        dt = datetime.fromisoformat(text)
        if dt.tzinfo is None:
            raise ValueError(
                f"{text!r} has no UTC offset; write it like 2024-02-29T19:00:00Z"
            )
        return cls((dt - EPOCH) // HOUR)

    @classmethod
    def of(cls, year: int, month: int, day: int, hour: int) -> Self:
        """Create an hour from UTC calendar fields."""
        cycles, year_offset = divmod(year - EPOCH.year, _CYCLE_YEARS)
        start = datetime(EPOCH.year + year_offset, month, day, hour, tzinfo=UTC)
        return cls(cycles * _CYCLE_HOURS + (start - EPOCH) // HOUR)

    @classmethod
    def named_by(cls, partition_values: Iterable[int | str | None]) -> Self | None:
        """Create an hour from year, month, day and hour values, or return None if any is missing or invalid."""
        try:
            return cls.of(*map(int, partition_values))
        except (TypeError, ValueError):
            return None

    @classmethod
    def of_folder(cls, partition_path: str) -> Self | None:
        """Parse a ``year=.../month=.../day=.../hour=...`` partition path, or return None if it is invalid."""
        return cls.named_by(
            segment.partition("=")[2] for segment in partition_path.split("/")
        )

    @property
    def fields(self) -> tuple[int, int, int, int]:
        """The UTC year, month, day and hour."""
        cycles, hour_offset = divmod(self.number, _CYCLE_HOURS)
        start = EPOCH + hour_offset * HOUR
        return start.year + cycles * _CYCLE_YEARS, start.month, start.day, start.hour

    @property
    def folder(self) -> str:
        """The relative partition path in a table partitioned by hour."""
        return "/".join(
            f"{name}={value}"
            for name, value in zip(HOUR_COLUMNS, self.fields, strict=True)
        )

    @property
    def start(self) -> Column:
        """The start of the hour as a timestamp literal."""
        return F.expr(_hour_start_sql(self.number))

    def __str__(self) -> str:
        return "{:04}-{:02}-{:02}T{:02}:00Z".format(*self.fields)


def hour_range(first: Hour, last: Hour) -> list[Hour]:
    """Return the hours from ``first`` to ``last``, inclusive."""
    return [Hour(epoch_hour) for epoch_hour in range(first.number, last.number + 1)]


def _hour_start_sql(epoch_hour: int) -> str:
    return f"timestamp_seconds({epoch_hour * _SECONDS_PER_HOUR})"


def _in_list_sql(expression: str, values: Iterable[int | str]) -> str:
    """Build an IN predicate as SQL text, which takes one JVM call whereas ``isin`` takes several per value."""
    return f"{expression} IN ({', '.join(map(repr, sorted(set(values))))})"


def _in_epoch_hours_sql(time_col: str, epoch_hours: Iterable[int]) -> str:
    return _in_list_sql(
        f"floor(unix_seconds({time_col}) / {_SECONDS_PER_HOUR})", epoch_hours
    )


def in_hours(time_col: str, hours: Collection[Hour]) -> Column:
    """Return a predicate that matches rows whose timestamp falls in one of the given hours.

    The hours are merged into a few range predicates so that Parquet scans can skip row groups. If that would
    take too many ranges, they exclude only the widest gaps and an IN predicate filters out the rest.
    """
    epoch_hours = sorted({hour.number for hour in hours})
    if not epoch_hours:
        return F.lit(False)
    gaps = [
        (prev_hour + 1, next_hour)
        for prev_hour, next_hour in pairwise(epoch_hours)
        if next_hour > prev_hour + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    )
    starts = [epoch_hours[0], *(end for _, end in widest_gaps)]
    ends = [*(start for start, _ in widest_gaps), epoch_hours[-1] + 1]
    range_sql = " OR ".join(
        f"{time_col} >= {_hour_start_sql(start)} AND {time_col} < {_hour_start_sql(end)}"
        for start, end in zip(starts, ends, strict=True)
    )
    return F.expr(
        range_sql
        if widest_gaps == gaps
        else f"({range_sql}) AND {_in_epoch_hours_sql(time_col, epoch_hours)}"
    )


def in_hour_partitions(hours: Collection[Hour]) -> Column:
    """Return a predicate that matches rows whose year, month, day and hour columns identify one of the hours."""
    partitions = [hour.fields for hour in hours]
    if not partitions:
        return F.lit(False)
    # Per-column predicates are pushed down to the scan, but with several hours they also match unwanted combinations.
    conditions = list(map(_in_list_sql, HOUR_COLUMNS, zip(*partitions, strict=True)))
    if len(partitions) > 1:
        partition_key = f"concat_ws('/', {', '.join(HOUR_COLUMNS)})"
        conditions.append(
            _in_list_sql(
                partition_key, ("/".join(map(str, fields)) for fields in partitions)
            )
        )
    return F.expr(" AND ".join(conditions))


def report_partition_hour(hours: Collection[Hour]) -> Column:
    """Return the partition hour for each row of a report that covers ``hours``.

    This is normally the row's own ``timestamp``. Rows derived from events stored in the wrong partition can fall
    outside ``hours``. They are assigned to the earliest of ``hours``, so they are overwritten along with it and
    do not affect the existing rows for their own hour.
    """
    epoch_hours = [hour.number for hour in hours]
    return F.expr(
        f"if({_in_epoch_hours_sql('timestamp', epoch_hours)}, timestamp, {_hour_start_sql(min(epoch_hours))})"
    )
