"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.session import session_settings
from airtally.tables import files

# Let AQE coalesce cached plans; otherwise even a small result keeps the full shuffle partition count for every reader.
_COALESCE_CACHED_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_TARGET_FILE_BYTES = 32 * 2**20
# Rows take over 10x their Parquet size in memory; a task can sort or aggregate this much without spilling.
_BYTES_PER_TASK = 8 * 2**20
# Above this limit (e.g. when the input size is unknown), fall back to the session's shuffle partition count.
_MAX_TASKS = 100_000

# One entry per active ``removing_intermediates`` block, listing the directories ``materialize`` created in it.
_scratch_dir_stack: list[list[str]] = []


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/airtally/{prefix}-{uuid4().hex}"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. It is very large if there are no such files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_by_size(
    rows: DataFrame, *keys: str, sized_like: DataFrame
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with ``sized_like`` to keep partition size constant."""
    num_partitions = estimate_size_bytes(sized_like) // _BYTES_PER_TASK
    if not 1 < num_partitions <= _MAX_TASKS:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so that query branches with different filters can reuse the last shuffle.

    Spark would otherwise push each filter to the scan and recompute the rows per branch. Filters cannot be pushed
    through the generator, which leaves the rows unchanged.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def materialize(
    rows: DataFrame,
    prefix: str,
    schema: StructType | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back with their own schema or a compatible one.

    This computes the rows once for all consumers, truncates their lineage, and gives joins accurate size statistics.
    ``sized_like`` is a file-backed DataFrame of similar or larger size. If it is too small to yield a reasonably
    sized file per shuffle partition, the output is compacted into fewer files.
    """
    if sized_like is not None:
        file_count = 1 + estimate_size_bytes(sized_like) // _TARGET_FILE_BYTES
        if file_count < int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            # Shuffle whole partitions. Round-robin repartitioning could drop or duplicate rows if a retried task
            # produced different output, as can happen with generated IDs or collected lists.
            rows = rows.repartitionById(file_count, F.spark_partition_id())
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    if _scratch_dir_stack:
        _scratch_dir_stack[-1].append(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


@contextmanager
def removing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created in the block. Write results before exiting."""
    _scratch_dir_stack.append([])
    try:
        yield
    finally:
        for path in _scratch_dir_stack.pop():
            files.remove_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, e.g. while processing a micro-batch.

    The data is unpersisted on exit, and partitions lost with an executor are recomputed.
    """
    with session_settings(rows.sparkSession, _COALESCE_CACHED_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
