"""Parquet-backed tables, with one class per write pattern."""

from collections.abc import Callable, Collection, Hashable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airtally.session import get_compression_codec, session_settings
from airtally.tables import files

# Per-directory overhead dominates small writes, so limit coalescing to spread many small partitions over all cores.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Above 32 directories, Spark runs a listing job with one task each, which is slower than listing 1,000 on the driver.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}
# Keeping one writer open per output partition lets a task with few partitions skip the sort, which avoids spills.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# The open cost equals the maximum partition size, so each task reads exactly one whole file.
FILE_PER_TASK_SETTINGS = CONCURRENT_WRITER_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
# Only the V2 Parquet source can answer a count from file footers instead of scanning rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory in schema column order. Return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def partition_writer(
    rows: DataFrame, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    """Return a writer with dynamic partition overwrite. Each task writes one file per partition it has rows for."""
    writer = rows.write.options(
        partitionOverwriteMode="dynamic",
        compression=get_compression_codec(rows.sparkSession),
    )
    return writer.mode(mode).partitionBy(*partition_by)


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    order_by: Sequence[str] = (),
) -> None:
    """Append to or overwrite only the partitions present in ``rows``, sorting each file by ``order_by``.

    Rebalancing produces a single file for a small partition and splits a large one across tasks.
    """
    with session_settings(rows.sparkSession, _SMALL_WRITE_SETTINGS):
        write_in_order(
            rows.hint("rebalance", *partition_by), path, partition_by, mode, order_by
        )


def write_in_order(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    order_by: Sequence[str],
) -> None:
    """Write like ``write_partitions``, but sort within each task and skip the shuffle."""
    partition_writer(
        rows.sortWithinPartitions(*partition_by, *order_by), partition_by, mode
    ).parquet(path)


def copy_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Write like ``write_partitions``, but skip the shuffle. Use when the source files already have a good layout."""
    with session_settings(rows.sparkSession, FILE_PER_TASK_SETTINGS):
        partition_writer(rows, partition_by, mode).parquet(path)


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently so that their small final stages do not leave cores idle.

    Wait for all writes to finish, and raise if any of them failed.
    """
    # Apply the settings around the whole pool; otherwise one write could restore them while another still needs them.
    with session_settings(
        spark, _SMALL_WRITE_SETTINGS | _DRIVER_LISTING_SETTINGS
    ), ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is updated by overwriting whole partitions. The schema includes the partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing others. Missing partitions are skipped."""
        if folders is None:
            return read_folder(self.spark, self.path, self.schema)
        if not (paths := self._paths(folders)):
            return empty_dataframe(self.spark, self.schema)
        with session_settings(self.spark, _DRIVER_LISTING_SETTINGS):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.select(*self.schema.names)

    def count(self, folders: Collection[str]) -> int:
        """Count the rows in the given partitions using Parquet footer metadata."""
        with session_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            return self.read(folders).count()

    def folder_column(self) -> Column:
        """Return a column with each row's partition path, relative to the table root."""
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.partition_by
        )
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in zip(self.partition_by, values)
            ),
        )

    def inventory(self, folders: Collection[str] | None = None) -> DataFrame:
        """List the ``folder`` and ``length`` of each data file in all or the given partitions, without opening any."""
        if not (paths := self._paths(folders)):
            return empty_dataframe(
                self.spark, StructType.fromDDL("folder string, length long")
            )
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        depth = len(self.partition_by)
        folder = F.substring_index(
            F.substring_index("path", "/", -depth - 1), "/", depth
        )
        return files_df.select(folder.alias("folder"), "length")

    def folders(self, candidates: Collection[str] | None = None) -> set[str]:
        """Return the existing partition paths relative to the table root, optionally limited to ``candidates``."""
        return self._listed(candidates, "")

    def replace(
        self,
        rows: DataFrame,
        folders: Collection[str] | None = None,
        write: Callable[..., None] = write_partitions,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        existing_files = self._listed(folders, "/*.parquet")
        write(
            rows.select(*self.schema.names), self.path, self.partition_by, "overwrite"
        )
        if not existing_files:
            return
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
        for folder in set(
            map(self._folder_of, existing_files & self._listed(folders, "/*.parquet"))
        ):
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _paths(self, folders: Collection[str] | None) -> list[str]:
        return [f"{self.path}/{folder}" for folder in sorted(self.folders(folders))]

    def _folder_of(self, path: str) -> str:
        return "/".join(path.split("/")[: len(self.partition_by)])

    def _listed(self, folders: Collection[str] | None, suffix: str) -> set[str]:
        """Glob paths in all or the given partitions. Passing partitions avoids listing the table's full history."""
        if folders is None:
            return set(
                files.glob(
                    self.spark,
                    self.path,
                    "/".join(f"{name}=*" for name in self.partition_by) + suffix,
                )
            )
        if not folders:
            return set()
        requested = set(folders)
        levels = map(
            set, zip(*(folder.split("/") for folder in requested), strict=True)
        )
        pattern = (
            "/".join(
                "{" + ",".join(names) + "}" if len(names) > 1 else names.pop()
                for names in levels
            )
            + suffix
        )
        return {
            path
            for path in files.glob(self.spark, self.path, pattern)
            if self._folder_of(path) in requested
        }


@dataclass(frozen=True)
class VersionStore:
    """Numbered version directories. A version is committed only once Spark has written its ``_SUCCESS`` marker."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the path of a version."""
        return f"{self.path}/version={version}"

    def complete(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._matching("version=*/_SUCCESS")

    def unused(self) -> int:
        """Return a version number higher than all existing ones, including failed writes."""
        return max(self._matching("version=*"), default=0) + 1

    def write(self, rows: DataFrame, version: int, mode: str = "errorifexists") -> None:
        """Write a version with its ``_SUCCESS`` marker."""
        rows.write.mode(mode).options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(version)
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as version ``batch_id``, overwriting any output from a previous attempt."""
        if files.exists(self.spark, self.folder(batch_id + 1)):
            raise ValueError(
                f"{self.path} is ahead of its stream; was the checkpoint replaced?"
            )
        self.write(rows, batch_id, "overwrite")
        bookmark_prefix = f"{self.path}/_bookmark/version="
        if (bookmarked_id := self._bookmarked()) is None:
            files.make_folder(self.spark, f"{bookmark_prefix}{batch_id}")
        elif bookmarked_id != batch_id:
            files.rename(
                self.spark,
                f"{bookmark_prefix}{bookmarked_id}",
                f"{bookmark_prefix}{batch_id}",
            )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch. The bookmark avoids listing every batch directory."""
        batch_id = self._bookmarked()
        if batch_id is None or not self._is_complete(batch_id):
            return max(self.complete(), default=-1) + 1
        # The job may have stopped after committing a batch but before updating the bookmark.
        while self._is_complete(batch_id + 1):
            batch_id += 1
        return batch_id + 1

    def _bookmarked(self) -> int | None:
        return max(
            VersionStore(self.spark, f"{self.path}/_bookmark")._matching("version=*"),
            default=None,
        )

    def _is_complete(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder(version)}/_SUCCESS")

    def _matching(self, pattern: str) -> list[int]:
        names = (
            match.split("/")[0] for match in files.glob(self.spark, self.path, pattern)
        )
        return sorted(int(name.removeprefix("version=")) for name in names)


class VersionedTable:
    """A table that is replaced by writing a new version alongside the previous ones. Implements ``UserTable``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._versions = VersionStore(spark, path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._versions.folder(self._current())
        )

    def revision(self) -> Hashable:
        version = self._current()
        return version, files.size(self._spark, self._versions.folder(version))

    def create(self) -> None:
        if not self._versions.complete():
            self.replace(empty_dataframe(self._spark, self._schema))

    def append(self, rows: DataFrame) -> None:
        self._versions.write(
            rows.select(*self._schema.names), self._current(), "append"
        )

    def replace(self, rows: DataFrame) -> None:
        self._versions.write(rows.select(*self._schema.names), self._versions.unused())

    def erase(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        current_df = self.read()
        checked_folder = self._versions.folder(self._current())
        if (retained_df := filter_fn(current_df)).count() < current_df.count():
            self.replace(retained_df)
        for folder in map(self._versions.folder, self._versions.complete()[:-1]):
            previous_df = read_folder(self._spark, folder, self._schema)
            # The version checked above has been superseded only if it contained rows to erase.
            if (
                folder == checked_folder
                or filter_fn(previous_df).count() < previous_df.count()
            ):
                empty_dataframe(self._spark, self._schema).write.mode(
                    "overwrite"
                ).parquet(folder)

    def _current(self) -> int:
        committed_versions = self._versions.complete()
        if not committed_versions:
            raise FileNotFoundError(f"there is no table at {self._versions.path}")
        return committed_versions[-1]


def publish_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the latest version of the table at ``path`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


class UpsertTable:
    """A merge-on-read table that a streaming query upserts into by key.

    Each micro-batch writes only its changed rows, versioned by batch ID, and readers take the latest row per key.
    Every ``fold_every``-th version is compacted into a full snapshot, which bounds the number of versions to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = 32,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._fold_every = fold_every
        self._versions = VersionStore(spark, path)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.before(self._versions.next_batch())

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``."""
        if batch_id == 0:
            return empty_dataframe(self._spark, self._schema)
        snapshot_version = (batch_id - 1) // self._fold_every * self._fold_every
        changes = (
            self._spark.read.schema(
                StructType([*self._schema.fields, StructField("version", LongType())])
            )
            .option("basePath", self._versions.path)
            .parquet(
                *(
                    self._versions.folder(version)
                    for version in range(snapshot_version, batch_id)
                )
            )
        )
        return (
            changes.select(*self._schema.names)
            if snapshot_version == batch_id - 1
            else self._newest(changes)
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch by key."""
        if batch_id and batch_id % self._fold_every == 0:
            existing_df = self.before(batch_id).withColumn("version", F.lit(0))
            changes = self._newest(
                existing_df.unionByName(changes.withColumn("version", F.lit(1)))
            )
        self._versions.write_batch(changes.select(*self._schema.names), batch_id)

    def _newest(self, changes: DataFrame) -> DataFrame:
        # Keep the key columns outside the struct so that filters on them are pushed down to the scan.
        value_struct = F.struct(
            *(name for name in self._schema.names if name not in self._key)
        )
        latest_df = (
            changes.groupBy(*self._key)
            .agg(F.max_by(value_struct, "version").alias("rest"))
            .select("*", "rest.*")
        )
        return latest_df.select(*self._schema.names)
