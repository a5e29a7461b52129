"""Partitioned Parquet tables that support streaming appends and in-place rewrites by maintenance jobs.

Spark's file sink tracks its files in a metadata log, which every reader must load in full and no other job may
modify. Here, each write completes in a staging directory before it is moved into the table, so partitions contain
only committed files. Any Parquet reader can use them, and reading one partition lists only one directory.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.session import session_settings
from airtally.tables import files
from airtally.tables.parquet import (
    FILE_PER_TASK_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    PartitionedTable,
    copy_partitions,
    empty_dataframe,
    partition_writer,
    write_partitions,
)

TARGET_FILE_BYTES = 256 * 1024 * 1024
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Rows take over ten times their Parquet size in memory; a task can sort a split of this size without spilling.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}
# At or above this average row count per file, reducing the number of files is not worth a shuffle.
_MIN_ROWS_PER_FILE = 5_000
# Spark would otherwise run a union of single-partition inputs as one task, and generate code for each input.
_UNION_WRITE_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.codegen.wholeStage": "false",
}
# Compaction scans each partition separately, and every task receives the plan for all the scans in its job.
_PARTITIONS_PER_JOB = 64

Change = Callable[[DataFrame], DataFrame]


class AppendableTable(PartitionedTable):
    """A partitioned table with idempotent appends and rewrites.

    A running stream and one rewrite may use the table concurrently. Each registers its partitions and then checks
    for conflicts, so if they overlap, at least one fails before modifying the table. Jobs recover any pending
    rewrite on startup, so do not start one while a rewrite is in progress.
    """

    def append(self, df: DataFrame, *order_by: str) -> None:
        """Append rows, shuffling only if a row count shows that the write would otherwise produce small files.

        Without a shuffle, each task sorts and writes its own rows; ``order_by`` should cluster similar rows.
        """
        self.finish_rewrite()
        df = df.select(*self.schema.names)
        with session_settings(df.sparkSession, _SMALL_SPLIT_SETTINGS):
            (avg_rows_per_file,) = (
                df.groupBy(F.spark_partition_id(), *self.partition_by)
                .count()
                .agg(F.avg("count"))
                .first()
            )
            if (avg_rows_per_file or 0) < _MIN_ROWS_PER_FILE:
                write_partitions(df, self.path, self.partition_by, "append")
            else:
                sorted_df = df.sortWithinPartitions(*self.partition_by, *order_by)
                partition_writer(sorted_df, self.partition_by, "append").parquet(
                    self.path
                )

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int) -> bool:
        """Append the batch identified by ``writer_id`` and ``batch_id``, and return whether ``df`` was evaluated.

        Retrying a writer's latest batch ID only finishes committing the files already staged.
        """
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} has the log of Spark's file sink, which would hide new files from readers"
            )
        staging = self._staging(f"append-{writer_id}")
        is_new = not files.exists(self.spark, f"{staging.path}/_staged-{batch_id}")
        if is_new:
            staging._fill(df)
            files.make_folder(self.spark, f"{staging.path}/_staged-{batch_id}")
        if (pending_partitions := self._pending()) and staging.folders(
            pending_partitions
        ):
            raise RuntimeError(
                f"{self.path} is being rewritten; start this job again once that has ended"
            )
        files.move_contents(self.spark, staging.path, self.path)
        return is_new

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of the calling streaming query exactly once."""
        # Batch IDs restart with a new checkpoint, which also gets a new query ID.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not self.append_once(batch_df, query_id, batch_id):
            # Streaming state is only updated when the batch is evaluated, so force that with a no-op write.
            batch_df.write.format("noop").mode("overwrite").save()

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that appends every row exactly once."""
        self.finish_rewrite()
        writer = df.select(*self.schema.names).writeStream.foreachBatch(
            self.append_batch
        )
        return writer.option("checkpointLocation", checkpoint)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Change,
        row_change: int | None = 0,
        target_file_bytes: int | None = TARGET_FILE_BYTES,
        counted: int | None = None,
    ) -> None:
        """Overwrite the partitions with the result of ``transform``, in files of roughly the target size.

        The new rows are staged first. The old files are replaced only if no files were added concurrently and the row
        count changed by ``row_change``, unless that is None. After these checks, ``finish_rewrite`` can recover from
        any failure. Pass the partitions' current row count as ``counted`` to avoid an extra scan during validation.

        With no target size, each file is rewritten separately without a shuffle, which suits a simple filter.
        """
        self.finish_rewrite()
        if not partitions:
            return
        existing_df = self.read(partitions)
        staging = self._staging("rewrite")
        if target_file_bytes is None:
            with session_settings(self.spark, FILE_PER_TASK_SETTINGS):
                staging._fill(transform(existing_df))
        else:
            with session_settings(
                self.spark,
                CONCURRENT_WRITER_SETTINGS
                | {_ADVISORY_PARTITION_SIZE_CONF: str(target_file_bytes)},
            ):
                staging._fill(
                    transform(existing_df).hint("rebalance", *self.partition_by)
                )
        self._swap_in(partitions, existing_df, row_change, counted)

    def merge_files(self, file_counts: Mapping[str, int]) -> None:
        """Compact each partition into at most the given number of files, with the same checks as ``rewrite``.

        Each task coalesces files from one partition into a single file, so no shuffle or sort is needed.
        """
        self.finish_rewrite()
        if not (partitions := sorted(file_counts)):
            return
        existing_df = self.read(partitions)
        row_count = self.count(partitions)
        staging = self._staging("rewrite")
        staging._fill(empty_dataframe(self.spark, self.schema))
        with session_settings(
            self.spark, CONCURRENT_WRITER_SETTINGS | _UNION_WRITE_SETTINGS
        ):
            for start in range(0, len(partitions), _PARTITIONS_PER_JOB):
                job_partitions = partitions[start : start + _PARTITIONS_PER_JOB]
                df, partition_col = self.read(job_partitions), self.folder_column()
                partition_dfs = (
                    df.filter(partition_col == name).coalesce(file_counts[name])
                    for name in job_partitions
                )
                partition_writer(
                    reduce(DataFrame.union, partition_dfs), self.partition_by, "append"
                ).parquet(staging.path)
        self._swap_in(partitions, existing_df, row_change=0, counted=row_count)

    def _swap_in(
        self,
        partitions: Collection[str],
        existing_df: DataFrame,
        row_change: int | None,
        counted: int | None,
    ) -> None:
        """Validate a staged rewrite against ``existing_df`` and commit it."""
        staging = self._staging("rewrite")
        if row_change is not None:
            expected_existing_count = staging.count(partitions) - row_change
            # The caller's count may be stale, so recount before rejecting the rewrite.
            if (
                expected_existing_count != counted
                and expected_existing_count != existing_df.count()
            ):
                raise RuntimeError(
                    f"the row count is not as expected, so {self.path} stays as it was"
                )
        files.write_text(self.spark, f"{staging.path}/_folders", "\n".join(partitions))
        files.rename(
            self.spark, f"{staging.path}/_folders", f"{staging.path}/_announced"
        )
        if self._arriving(partitions) or set(self.read(partitions).inputFiles()) != set(
            existing_df.inputFiles()
        ):
            self.finish_rewrite()
            raise RuntimeError(
                f"files arrived during the rewrite, so {self.path} stays as it was"
            )
        files.make_folder(self.spark, f"{staging.path}/_checked")
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit a pending rewrite if it passed validation, or abort it otherwise, then clear its staged data."""
        staging = self._staging("rewrite")
        if not (partitions := self._pending()):
            return
        staged_df = staging.read(partitions)
        if files.exists(self.spark, f"{staging.path}/_checked"):
            self.replace(staged_df, partitions, copy_partitions)
            files.rename(
                self.spark, f"{staging.path}/_checked", f"{staging.path}/_done"
            )
        staging._fill(empty_dataframe(self.spark, self.schema))

    def _pending(self) -> list[str]:
        """Return the partitions registered by a pending rewrite."""
        manifest_path = f"{self._staging('rewrite').path}/_announced"
        return (
            files.read_text(self.spark, manifest_path).splitlines()
            if files.exists(self.spark, manifest_path)
            else []
        )

    def _arriving(self, partitions: Collection[str]) -> bool:
        """Return whether an append has staged files for any of the partitions."""
        return bool(self._staging("append-*")._listed(partitions, "/*.parquet"))

    def _staging(self, name: str) -> Self:
        return replace(self, path=f"{self.path}_staging/{name}")

    def _fill(self, df: DataFrame) -> None:
        """Overwrite this entire staging directory with ``df``."""
        writer = partition_writer(
            df.select(*self.schema.names), self.partition_by, "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").parquet(self.path)
