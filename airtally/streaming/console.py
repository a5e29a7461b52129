"""Console preview of the stream for operators: prints the latest five-minute totals as windows close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally import schemas
from airtally.operators.skew import HotKeys
from airtally.sources.dataset import Dataset
from airtally.sources.topic import StreamSource
from airtally.streaming.runner import StreamOptions, run_with_dimension
from airtally.streaming.usage import build_streaming_totals
from airtally.tables.parquet import VersionedTable
from airtally.tables.roles import Dimension
from airtally.tables.scratch import cached, new_scratch_dir


def run_preview(
    source: StreamSource,
    users: Dimension,
    storage: str,
    pace: StreamOptions,
    lines: int = 20,
) -> DataFrame:
    """Print the largest totals of the latest window whenever windows close.

    All totals for that window are stored in ``<storage>/newest_window`` and returned when the stream ends. The
    preview uses its own checkpoint and does not modify the streaming job's tables.
    """
    preview_table = VersionedTable(
        source.spark, f"{storage}/newest_window", schemas.METRIC
    )

    def show_latest_window(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as closed_windows:
            (latest_timestamp,) = closed_windows.agg(
                F.max(F.unix_seconds("timestamp"))
            ).first()
            if latest_timestamp is not None:
                preview_table.replace(
                    closed_windows.filter(
                        F.unix_seconds("timestamp") == latest_timestamp
                    )
                )
                preview_table.read().orderBy(F.desc("value"), "type", "id").show(
                    lines, truncate=40
                )

    def build_writers(hot_keys: HotKeys) -> list[DataStreamWriter]:
        writer = build_streaming_totals(
            source, users, hot_keys=hot_keys
        ).writeStream.foreachBatch(show_latest_window)
        return [writer.option("checkpointLocation", f"{storage}/preview_checkpoint")]

    run_with_dimension(source.spark, pace, users, build_writers)
    preview_table.create()
    return preview_table.read()


def run_console(
    source: StreamSource,
    users: Dimension,
    storage: str,
    pace: StreamOptions,
    lines: int = 20,
) -> None:
    """Print the first rows of each micro-batch of closed-window totals to Spark's console sink, for debugging."""

    def build_writers(hot_keys: HotKeys) -> list[DataStreamWriter]:
        writer = build_streaming_totals(
            source, users, hot_keys=hot_keys
        ).writeStream.format("console")
        return [
            writer.options(
                numRows=lines,
                truncate=False,
                checkpointLocation=f"{storage}/console_checkpoint",
            )
        ]

    run_with_dimension(source.spark, pace, users, build_writers)


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the latest five-minute totals of the recorded stream, and return that window's totals."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "preview")
    return run_preview(
        dataset.device_messages,
        dataset.user_metadata,
        storage,
        StreamOptions.backlog(dataset.device_messages),
    )
