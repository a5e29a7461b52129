"""Table interfaces used by the jobs. Each has both a Parquet and a SQL implementation."""

from collections.abc import Callable, Collection, Hashable, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.hours import Hour


class Dimension(Protocol):
    """A lookup table for a streaming query. It may change while the query is running."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def revision(self) -> Hashable:
        """Return a token that changes when the DataFrame from a previous ``read`` becomes stale."""


class UserTable(Dimension, Protocol):
    """The user dimension table."""

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace all rows. ``rows`` may be derived from this table; a failure leaves it unchanged."""

    def erase(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Keep only the rows returned by ``filter_fn`` and purge the rest, including any historical copies."""


class SourceCounts(NamedTuple):
    """The event counts behind an hourly report. The hour is recomputed when the data lake contains more events.

    ``events`` is the number of events in the hour's partition. ``misfiled`` is the number that were moved into or
    out of the hour because they were attributed by event time rather than by partition.
    """

    events: int
    misfiled: int = 0


class HourlyTable(Protocol):
    """A report table with a ``timestamp`` column, written in whole hours."""

    def read(self) -> DataFrame:
        """Read the rows of all stored hours."""

    def bases(self, hours: Collection[Hour]) -> dict[Hour, SourceCounts]:
        """Return the source counts for each of ``hours`` that is stored, including hours with an empty report."""

    def replace_hours(
        self, rows: DataFrame, source_counts: Mapping[Hour, SourceCounts]
    ) -> None:
        """Overwrite the hours in ``source_counts`` with ``rows``, leaving other hours unchanged."""


class WindowTable(Protocol):
    """A sink for finalized streaming windows."""

    def read(self) -> DataFrame:
        """Read the rows of all stored windows."""

    def writer(self, windows: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that appends each window exactly once, even if its micro-batch is replayed."""

    def replace_windows(self, rows: DataFrame, hours: Collection[Hour]) -> None:
        """Replace all windows that start within ``hours`` with ``rows``."""
