"""Benchmark decontamination: find benchmark n-grams in the training texts, using one FM-index per shard.

The corpus is not shuffled. Each task indexes its texts one shard at a time and searches that index for all n-grams.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from airtally.llm.batches import (
    Batches,
    BatchColumns,
    map_batches,
    total_text_bytes,
    iter_text_slices,
)
from airtally.llm.corpus import read_table
from airtally.llm.fm_index import FMIndex
from airtally.llm.texts import (
    ALPHANUMERIC_TABLE,
    SPANS_TYPE,
    Spans,
    Texts,
    Words,
    to_list_array,
    copy_byte_ranges,
)
from airtally.tables.scratch import materialize

# The FM-index reserves 0 for its sentinel.
_END_OF_TEXT, _FIRST_WORD = 1, 2
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, word_spans {SPANS_TYPE}, byte_spans {SPANS_TYPE}, clean_text string, "
    "item_ids array<string>, new_item_ids array<string>"
)


class _BenchmarkNgrams(NamedTuple):
    """Distinct benchmark n-grams as ranges of ``words``, with the items that contain each n-gram (``holders``)."""

    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, width: int) -> Self:
        item_words = (
            Texts.of(items["text"].combine_chunks())
            .ascii_lower()
            .words(ALPHANUMERIC_TABLE)
        )
        word_ids, vocabulary = item_words.numbered()
        ngram_counts = np.where(
            item_words.counts > 0, np.maximum(item_words.counts - width + 1, 1), 0
        )
        item_indices = lengths_to_segment_ids(ngram_counts)
        starts = expand_ranges(item_words.offsets[:-1], ngram_counts)
        lengths = np.minimum(item_words.counts, width)[item_indices]
        ngrams = copy_byte_ranges(
            word_ids.tobytes(),
            word_ids.itemsize * starts,
            word_ids.itemsize * (starts + lengths),
        )
        ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
        _, first_idx, counts = np.unique(
            ngram_ids, return_index=True, return_counts=True
        )
        postings = item_indices[np.argsort(ngram_ids)]
        item_ids = items["item_id"].combine_chunks()
        return cls(
            word_ids,
            vocabulary,
            starts[first_idx],
            lengths[first_idx],
            postings,
            lengths_to_offsets(counts),
            item_ids,
        )

    def items_by_text(
        self, ngram_ids: np.ndarray, text_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        """Return, for each text, the ids of the items that contain any n-gram matched in it."""
        text_ids, ngram_ids = np.divmod(np.unique(text_ids << 32 | ngram_ids), 2**32)
        item_counts = np.diff(self.holder_offsets)[ngram_ids]
        item_indices = self.holders[
            expand_ranges(self.holder_offsets[ngram_ids], item_counts)
        ]
        text_ids, item_indices = np.divmod(
            np.unique(np.repeat(text_ids, item_counts) << 32 | item_indices), 2**32
        )
        return to_list_array(
            self.item_ids.take(item_indices),
            np.bincount(text_ids, minlength=text_count),
        )


def _find_occurrences(
    shard: Words, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the shard, and return the n-gram id, text id and starting word offset of every match."""
    word_ids, vocabulary = shard.numbered()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, shard.offsets[1:], _END_OF_TEXT))
    benchmark_word_ids = (
        pc.index_in(vocabulary, ngrams.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = np.zeros(len(ngrams.vocabulary), np.int32)
    symbols[benchmark_word_ids[benchmark_word_ids >= 0]] = (
        np.flatnonzero(benchmark_word_ids >= 0) + _FIRST_WORD
    )
    ngram_ids, positions = index.find(
        symbols[ngrams.words], ngrams.starts, ngrams.lengths
    )
    text_starts = shard.offsets[:-1] + np.arange(len(shard.counts))
    text_ids = np.searchsorted(text_starts, positions, "right") - 1
    return ngram_ids, text_ids, positions - text_starts[text_ids]


def _search_shards(
    batches: Batches, items: Broadcast, width: int, shard_bytes: int, carried: list[str]
) -> Iterator[BatchColumns]:
    """Search each shard for one block of benchmark items, and merge the matches with those of earlier blocks."""
    ngrams = None
    for shard in iter_text_slices(batches, shard_bytes):
        ngrams = ngrams or _BenchmarkNgrams.of(items.value, width)
        texts, count = Texts.of(shard["text"]), len(shard)
        words = texts.ascii_lower().words(ALPHANUMERIC_TABLE)
        ngram_ids, text_ids, match_starts = _find_occurrences(words, ngrams)
        new_spans = (text_ids, match_starts, match_starts + ngrams.lengths[ngram_ids])
        spans = Spans.merging(
            *(
                np.concatenate(parts)
                for parts in zip(Spans.of(shard["word_spans"]), new_spans)
            )
        )

        first_word = words.offsets[spans.texts]
        first_byte = texts.starts[spans.texts]
        byte_starts = words.starts[first_word + spans.starts]
        byte_ends = words.ends[first_word + spans.ends - 1]
        byte_spans = Spans(
            spans.texts, byte_starts - first_byte, byte_ends - first_byte
        )
        hits = spans.covered(count)
        yield [
            *(shard[name] for name in carried),
            words.counts,
            hits,
            spans.column(count),
            byte_spans.column(count),
            pc.if_else(hits > 0, texts.without(byte_spans), None),
            shard["item_ids"],
            ngrams.items_by_text(ngram_ids, text_ids, count),
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    carry: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag the words covered by any n-gram of a ``benchmark`` item (``item_id``, ``text``).

    ASCII letters are lowercased, and words are runs of digits, letters and non-ASCII characters. An n-gram is ``width``
    consecutive words of an item; a shorter item is one n-gram, and an item without words has none. The benchmark's size
    is computed first, and it is broadcast in blocks of about ``block_bytes``. Each block takes one pass over the corpus.

    Returns the ``carry`` columns, ``n_words``, ``n_hit``, the merged removal spans as ``word_spans`` and
    ``byte_spans``, ``clean_text`` (the text with those spans removed; null if there are none), ``item_ids``
    (distinct, sorted as strings) and ``contaminated``.

    A null text has no words. Rows are processed independently, so null ids and duplicate rows need no special handling.
    Items that share an id are listed once; an item with a null id flags words but is not listed. Result columns replace
    ``carry`` columns of the same name. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    result_schema = StructType.fromDDL(_CONTAMINATION_SCHEMA)
    carried = [
        name
        for name in carry
        if name.lower() not in [*result_schema.names, "contaminated"]
    ]
    input_cols = list(dict.fromkeys([*carried, "text"]))
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_blocks = max(1, ceil(total_text_bytes(benchmark) / block_bytes))

    df = documents.select(
        *input_cols,
        F.lit(None).cast(SPANS_TYPE).alias("word_spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for block in range(num_blocks):
        df = df.select(*input_cols, "word_spans", "item_ids")
        df = materialize(df, "contamination") if block else df
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            block_items.combine_chunks()
        )
        carry_cols = carried if block == num_blocks - 1 else input_cols
        search = partial(
            _search_shards,
            items=broadcast_items,
            width=width,
            shard_bytes=shard_bytes,
            carried=carry_cols,
        )
        df = map_batches(
            df,
            search,
            StructType([*(df.schema[name] for name in carry_cols), *result_schema]),
        )
        merged_ids = F.sort_array(
            F.array_compact(F.array_union("item_ids", "new_item_ids"))
        )
        df = df.withColumn("item_ids", merged_ids).drop("new_item_ids")
    return df.withColumn("contaminated", F.col("n_hit") > 0)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the number of words covered by benchmark 10-grams and a digest of the matched item ids."""
    return find_contamination(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
