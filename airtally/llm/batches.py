"""Helpers for running NumPy code over DataFrames in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm.arrays import lengths_to_offsets, run_start_mask

Batches = Iterable[pa.RecordBatch]
BatchColumns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays are about ten times the size of the input text, and should fit in the CPU cache.
SLICE_BYTES = 512 * 1024
# An executor buffers each Arrow batch several times off-heap, so Spark's default of 64 MB is too large.
BATCH_BYTES = 6 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with less than ``slice_bytes`` of text each, excluding the slice's last row."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(text_sizes)[:-1] // slice_bytes)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch[start:stop]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[BatchColumns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, and cast them to ``schema``.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = (
                column if isinstance(column, pa.Array) else pa.array(column)
                for column in columns
            )
            typed = [
                array.cast(field.type, safe=False)
                for array, field in zip(arrays, arrow_schema, strict=True)
            ]
            yield pa.record_batch(typed, schema=arrow_schema)
        # Workers are reused, and would otherwise hold their peak memory while other stages run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_text_metrics(
    documents: DataFrame,
    compute_metrics: Callable[[pa.Array], BatchColumns],
    metrics_ddl: str,
    carry: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``carry`` columns plus the ``metrics_ddl`` columns computed from each text, without a shuffle."""
    metrics_schema = StructType.fromDDL(metrics_ddl)
    carried = [name for name in carry if name.lower() not in metrics_schema.names]
    df = documents.select(*dict.fromkeys([*carried, "text"]))

    def append_metrics(batches: Batches) -> Iterator[BatchColumns]:
        for batch in iter_text_slices(batches, slice_bytes):
            yield [*(batch[name] for name in carried), *compute_metrics(batch["text"])]

    return map_batches(
        df,
        append_metrics,
        StructType([*(df.schema[name] for name in carried), *metrics_schema]),
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total UTF-8 size of the ``text`` column in bytes. Triggers a Spark job."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_num_partitions(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the number of partitions needed for ``total_size``, and at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_size / partition_size),
    )
