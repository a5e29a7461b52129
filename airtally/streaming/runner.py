"""Lifecycle management for a job's concurrent streaming queries."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.operators.skew import HotKeys, get_observed_hot_keys
from airtally.session import session_settings
from airtally.sources.dataset import ParquetInput
from airtally.tables.roles import Dimension

_BACKLOG_BYTES_PER_PARTITION = 1024 * 1024
_MAX_PARTITIONS_PER_CORE = 4
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and partitioning options for a streaming job.

    With an ``interval``, the job uses a processing-time trigger and runs until stopped. Without one, it processes the
    available data and terminates. ``state_partitions`` overrides the session's shuffle partitions; Spark fixes the
    value in the checkpoint on first start. ``files_per_hour`` caps the files a micro-batch adds to an hour partition.
    """

    interval: timedelta | None = None
    state_partitions: int | None = None
    files_per_hour: int | None = None

    @classmethod
    def backlog(cls, *inputs: ParquetInput) -> Self:
        """Return options for one pass over recorded input. State partitions scale with its size, as each writes files per batch."""
        cores = inputs[0].spark.sparkContext.defaultParallelism
        target_partitions = ceil(
            sum(source.size() for source in inputs) / _BACKLOG_BYTES_PER_PARTITION
        )
        return cls(
            state_partitions=max(
                1, min(target_partitions, _MAX_PARTITIONS_PER_CORE * cores)
            )
        )

    def without_end(self) -> Self:
        """Return a copy with a zero trigger interval, so the job processes new input as it arrives until stopped."""
        return replace(self, interval=timedelta(0))

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with these options."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval // timedelta(milliseconds=1)} milliseconds"
            )
        settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(spark, settings):
            return writer.start()


@contextmanager
def running(
    spark: SparkSession, pace: StreamOptions, *writers: DataStreamWriter
) -> Iterator[list[StreamingQuery]]:
    """Run the queries concurrently for the duration of the block, and stop them all on exit, even after an error."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(pace.start(spark, writer))
            stack.callback(queries[-1].stop)
        yield queries


def _await_termination(
    queries: Sequence[StreamingQuery], within: timedelta | None
) -> bool:
    """Wait for all queries to terminate, returning False on timeout. Raise as soon as any query fails."""
    start_time = time.monotonic()
    while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
        if (
            within is not None
            and time.monotonic() - start_time >= within.total_seconds()
        ):
            return False
    return True


def run(spark: SparkSession, pace: StreamOptions, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all terminate. If one fails, the others are stopped and the job fails."""
    with running(spark, pace, *writers) as queries:
        _await_termination(queries, within=None)


def run_with_dimension(
    spark: SparkSession,
    pace: StreamOptions,
    dimension: Dimension,
    writers: Callable[[HotKeys], Iterable[DataStreamWriter]],
) -> None:
    """Like ``run``, for queries that join to a dimension table. ``writers`` builds them from the stream's hot keys.

    The queries are rebuilt and restarted from their checkpoints when the dimension has a new revision, or when
    their micro-batches reveal a hot key that the current plan does not salt.
    """
    hot_keys = None
    while True:
        revision = dimension.revision()
        with running(spark, pace, *writers(hot_keys)) as queries:
            while not _await_termination(queries, within=pace.interval):
                observed_hot_keys = get_observed_hot_keys(spark, queries)
                updated_hot_keys = (
                    hot_keys
                    if observed_hot_keys is None
                    else observed_hot_keys.union(hot_keys or ())
                )
                needs_restart = (
                    updated_hot_keys != hot_keys or dimension.revision() != revision
                )
                # Let every query complete a micro-batch first, or restarts could interrupt a long one indefinitely.
                if needs_restart and all(
                    query.lastProgress is not None for query in queries
                ):
                    hot_keys = updated_hot_keys
                    break
            else:
                return
