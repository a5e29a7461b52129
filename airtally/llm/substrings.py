"""Word-level substring deduplication: keep the first occurrence of every long passage and remove the later ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    span_coverage_mask,
    sliding_uint64_view,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    duplicate_indices,
)
from airtally.llm.batches import Batches, BatchColumns, map_batches, iter_text_slices
from airtally.llm.corpus import read_table
from airtally.llm.superkmers import (
    BUCKET_BYTES,
    Tokens,
    WindowRule,
    with_repeated_spans,
)
from airtally.llm.texts import (
    SPANS_TYPE,
    Spans,
    Texts,
    flatten_strings,
    to_list_array,
    copy_byte_ranges,
)

_MINIMISER_WORDS = 4


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words, counts), pa.scalar(b" ", pa.large_binary())
    )


def _word_tokens(texts: Texts) -> Tokens:
    """Tokenize texts into words. Packed runs have one space after each word, so equal windows are byte-identical."""
    words = texts.words()
    normalized = _join_words(words.strings(), words.offsets[-1:])[0].as_py() + b" "
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    return Tokens(
        words.hashes(),
        words.offsets[:-1],
        words.offsets[1:],
        lambda starts, ends: copy_byte_ranges(
            normalized, byte_offsets[starts], byte_offsets[ends]
        ),
    )


def _find_duplicate_windows(
    packed: pa.Array, windows: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of the windows that duplicate an earlier window.

    A first sort on a fingerprint (the length and three 8-byte samples) filters out windows that are definitely unique.
    The remaining candidates are sorted by their full contents.
    """
    data, _ = flatten_strings(packed)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    )
    first_words = expand_ranges(lengths_to_offsets(windows + width - 1)[:-1], windows)
    starts = word_starts[first_words]
    ends = word_starts[first_words + width]

    uint64_view = sliding_uint64_view(data)
    max_offsets = np.maximum(ends - starts - 8, 0)
    fingerprints = (
        mix64(mix64(uint64_view[starts]) + uint64_view[starts + max_offsets // 2])
        + uint64_view[starts + max_offsets]
    )
    candidates = duplicate_indices(
        fingerprints * (max_offsets > 0) + (ends - starts).astype(np.uint64)
    )

    contents = copy_byte_ranges(data, starts[candidates], ends[candidates])
    # The sort is stable, so each group of equal windows starts with its earliest occurrence.
    order = pc.sort_indices(contents).to_numpy()
    contents = contents.take(order)
    equals_previous = pc.equal(contents[1:], contents[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.sort(candidates[order[1:][equals_previous]])


def word_window_rule(width: int) -> WindowRule:
    """Build a rule for ``width``-word windows that marks every occurrence after the first as a repeat."""
    return WindowRule(
        width, min(width, _MINIMISER_WORDS), True, _word_tokens, _find_duplicate_windows
    )


def _remove_word_spans(batches: Batches) -> Iterator[BatchColumns]:
    for batch in iter_text_slices(batches):
        words = Texts.of(batch["text"]).words()
        spans = Spans.of(batch["spans"])
        base_offsets = words.offsets[spans.texts]
        n_removed = spans.covered(len(batch))
        kept_words = words.strings().filter(
            ~span_coverage_mask(
                base_offsets + spans.starts,
                base_offsets + spans.ends,
                len(words.starts),
            )
        )
        yield [
            batch["doc_id"],
            words.counts,
            n_removed,
            spans.column(len(batch)),
            _join_words(kept_words, words.counts - n_removed),
        ]


def remove_repeated_passages(
    documents: DataFrame, width: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by start position. Duplicates are detected on the original input, and co-located by super-k-mer partitioning.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed word index ranges) and ``kept_text``
    (the remaining words, joined by single spaces).

    A null or empty text has no words. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are separate documents, in an arbitrary but deterministic order; null ids sort
    last. Other columns are ignored. Empty input returns no rows.
    """
    spans_df = with_repeated_spans(documents, word_window_rule(width), bucket_bytes)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"
    return map_batches(spans_df, _remove_word_spans, schema)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
