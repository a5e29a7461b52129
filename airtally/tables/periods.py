"""Parquet tables for time-based aggregates: hourly reports and finalized streaming windows."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from airtally.functions.clock import hour_partition_columns
from airtally.functions.hours import Hour, report_partition_hour, in_hours
from airtally.schemas import HOUR_COLUMNS, with_hour_columns
from airtally.tables import files
from airtally.tables.growing import AppendableTable
from airtally.tables.parquet import PartitionedTable, write_partitions
from airtally.tables.roles import SourceCounts


def _monthly_metadata_path(hour: Hour) -> str:
    return "_computed_from/{}-{:02}.json".format(*hour.fields)


class ParquetHourlyTable:
    """An ``HourlyTable`` partitioned by hour, with each hour's source counts in a small monthly metadata file.

    Counts are cleared before an hour is overwritten and recorded afterwards, so a failure only causes a recompute.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark, self._path = spark, path
        self._table = PartitionedTable(
            spark, path, with_hour_columns(schema), HOUR_COLUMNS
        )
        # High-cardinality keys overflow Parquet's dictionary encoding and then compress well only when sorted.
        sort_columns = [
            column.name for column in schema if isinstance(column.dataType, StringType)
        ]
        self._write = partial(write_partitions, order_by=sort_columns)

    def read(self) -> DataFrame:
        return self._table.read().drop(*HOUR_COLUMNS)

    def bases(self, hours: Collection[Hour]) -> dict[Hour, SourceCounts]:
        metadata = {
            hour: counts
            for path in set(map(_monthly_metadata_path, hours))
            for hour, counts in self._noted(path).items()
        }
        return {
            hour: SourceCounts(*metadata[str(hour)])
            for hour in hours
            if str(hour) in metadata
        }

    def replace_hours(
        self, rows: DataFrame, source_counts: Mapping[Hour, SourceCounts]
    ) -> None:
        if not source_counts:
            return
        self._note(dict.fromkeys(self.bases(source_counts)))
        output_df = rows.withColumn(
            "period", report_partition_hour(source_counts)
        ).withColumns(hour_partition_columns("period"))
        self._table.replace(
            output_df, {hour.folder for hour in source_counts}, self._write
        )
        self._note(source_counts)

    def _noted(self, metadata_path: str) -> dict[str, list[int]]:
        if not files.exists(self._spark, f"{self._path}/{metadata_path}"):
            return {}
        text = files.read_text(self._spark, f"{self._path}/{metadata_path}")
        return json.loads(text) if text.endswith("}") else {}

    def _note(self, source_counts: Mapping[Hour, SourceCounts | None]) -> None:
        updates_by_path = defaultdict(dict)
        for hour, counts in source_counts.items():
            updates_by_path[_monthly_metadata_path(hour)][str(hour)] = counts
        for metadata_path, updates in updates_by_path.items():
            merged = {
                hour: counts
                for hour, counts in (self._noted(metadata_path) | updates).items()
                if counts
            }
            files.write_text(
                self._spark, f"{self._path}/{metadata_path}", json.dumps(merged)
            )


class ParquetWindowTable:
    """A ``WindowTable`` partitioned by UTC day."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ) -> None:
        self._schema = schema
        self._time_column = time_column
        self._table = AppendableTable(
            spark, path, with_hour_columns(schema)[:-1], HOUR_COLUMNS[:-1]
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._schema.names)

    def writer(self, windows: DataFrame, checkpoint: str) -> DataStreamWriter:
        return self._table.writer(self._filed(windows), checkpoint)

    def replace_windows(self, rows: DataFrame, hours: Collection[Hour]) -> None:
        self._table.finish_rewrite()
        day_folders = {hour.folder.rpartition("/")[0] for hour in hours}
        is_stale = in_hours(self._time_column, hours)
        row_count_delta = (
            rows.count() - self._table.read(day_folders).filter(is_stale).count()
        )
        self._table.rewrite(
            day_folders,
            lambda df: df.filter(~is_stale).unionByName(self._filed(rows)),
            row_count_delta,
        )

    def _filed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(hour_partition_columns(self._time_column)).select(
            *self._table.schema.names
        )
