"""Write and read a tokenized corpus as plane-compressed files of token ids in ``doc_id`` order."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import run_start_mask
from airtally.llm.batches import (
    Batches,
    BatchColumns,
    map_batches,
    total_text_bytes,
    iter_text_slices,
)
from airtally.llm.corpus import read_table, with_valid_text
from airtally.llm.encoding import CachingEncoder, TokenizerConfig
from airtally.llm.planes import TOKEN_ID_DTYPE, PlaneLayout, PlaneReader, PlaneWriter
from airtally.llm.texts import binary_array
from airtally.tables import files
from airtally.tables.scratch import new_scratch_dir

_SHARD_SCHEMA = "shard int, file string, n_documents bigint, n_tokens bigint"
_ENCODE_SLICE_BYTES = 3 * 2**20
_IDS_PER_BATCH = 2**21


def _write_shard(
    batches: Batches, uri: str, vocabulary: Broadcast, layout: PlaneLayout
) -> Iterator[BatchColumns]:
    slices = iter_text_slices(batches, _ENCODE_SLICE_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = CachingEncoder(TokenizerConfig(**vocabulary.value))
    file_name = f"shard-{shard_id:07d}-{uuid4().hex}.planes"
    file_system, output_dir = FileSystem.from_uri(uri)
    with file_system.open_output_stream(f"{output_dir}/{file_name}") as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_slice], slices):
            writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
        writer.finish()
    yield [[shard_id], [file_name], [writer.n_documents], [writer.n_tokens]]


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary: TokenizerConfig,
    plane_bits: int = 8,
    block_ids: int = 2**17,
    shard_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize all texts and write the token ids, in ascending ``doc_id`` order, to a new directory on shared storage.

    Each range partition of about ``shard_bytes`` of text becomes one file in the ``planes`` format. The Parquet table
    ``manifest`` lists the files with their starting token offsets, and is written last. Every task attempt uses a
    unique file name and only files in the manifest are read, so orphaned files from a lost executor are harmless.

    A null or empty text yields only the end token, and invalid UTF-8 is decoded as U+FFFD. Duplicate rows are all
    written; ties on ``doc_id`` are broken by a hash of the text, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if ``output_dir`` already has a manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    files.make_folder(spark, output_dir)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        ceil(total_text_bytes(documents) / shard_bytes),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_df = (
        documents.select(
            F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(
        _write_shard,
        uri=files.qualify_path(spark, output_dir),
        vocabulary=spark.sparkContext.broadcast(vars(vocabulary)),
        layout=PlaneLayout(vocabulary.id_bits(), plane_bits, block_ids),
    )
    # An unpartitioned window is safe here: there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    map_batches(with_valid_text(sorted_df), write_shard, _SHARD_SCHEMA).withColumn(
        "start", start_offset
    ).write.parquet(f"{output_dir}/manifest")


def _read_documents(reader: PlaneReader, shard_offset: int) -> Iterator[BatchColumns]:
    batch_starts = np.flatnonzero(run_start_mask(reader.offsets[:-1] // _IDS_PER_BATCH))
    for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
        offsets = reader.offsets[start : stop + 1]
        token_ids = binary_array(
            reader.read(offsets[0], offsets[-1]),
            (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize,
        )
        yield [
            reader.doc_ids[start:stop],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            token_ids,
        ]


def _read_shards(batches: Batches, uri: str) -> Iterator[BatchColumns]:
    file_system, input_dir = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{input_dir}/{shard['file']}") as file:
            yield from _read_documents(PlaneReader(file), shard["start"])


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents from a directory of token files, using one task per file.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``, encoded as
    little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{input_dir}/manifest"
    )
    (last_shard,) = manifest.agg(F.max("shard")).first()
    return map_batches(
        manifest.repartitionById(1 + (last_shard or 0), "shard"),
        partial(_read_shards, uri=files.qualify_path(spark, input_dir)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def export_tokens(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files with the 49k word BPE and end token id 1, then read them back.

    ``output_dir`` defaults to a new scratch directory. Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``
    as read from the files.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_dir(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        TokenizerConfig.load("word_bpe_49k.json", end_id=1, wordwise=True),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token offset, token count and checksum after a round trip through token files."""
    return export_tokens(read_table(spark, sf_dir))
