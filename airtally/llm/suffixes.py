"""Byte-level suffix-array deduplication: remove every long substring that occurs more than once in the corpus.

Finding the suffixes that share their first ``width`` bytes does not require a full suffix array. It is enough to sort
them to that depth with a most-significant-digit radix sort. The groups still tied at that depth are exactly the
repeated windows.

The pass that partitions suffixes across the cluster uses the window's minimiser as its digit instead of the leading
bytes. Both keys co-locate equal windows, but the minimiser lets adjacent suffixes be shuffled as a single string.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    sliding_uint64_view,
    expand_ranges,
    duplicate_run_mask,
    run_start_mask,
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
    copy_byte_ranges,
)

_MINIMISER_BYTES = 24
_DIGIT_BYTES = 8


def _argsort_within_groups(
    digits: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts each group by digit while preserving the order of the groups."""
    digit_order = np.argsort(digits)
    if not is_group_start[1:].any():
        return digit_order
    group_ids = np.cumsum(is_group_start)
    return digit_order[
        np.sort(group_ids[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share their first ``depth`` bytes with another, and a mask of group starts.

    Each pass splits the groups by the next eight bytes. Singleton groups are unique and are dropped.
    """
    digit_view = sliding_uint64_view(data, ">")
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_view[suffixes + offset] >> 8 * max(
            offset + _DIGIT_BYTES - depth, 0
        )
        if (run_start_mask(digits) & ~is_group_start).any():
            order = _argsort_within_groups(digits, is_group_start)
            suffixes = suffixes[order]
            is_group_start = is_group_start | run_start_mask(digits[order])
        tied_indices = np.flatnonzero(duplicate_run_mask(is_group_start))
        suffixes = suffixes[tied_indices]
        is_group_start = is_group_start[tied_indices]
    return suffixes, is_group_start


def _byte_tokens(texts: Texts) -> Tokens:
    return Tokens(
        texts.byte_values,
        texts.starts,
        texts.ends,
        lambda starts, ends: copy_byte_ranges(texts.data, starts, ends),
    )


def _find_repeated_windows(
    packed: pa.Array, windows: np.ndarray, width: int
) -> np.ndarray:
    data, offsets = flatten_strings(packed)
    suffixes = expand_ranges(offsets[:-1], windows)
    tied_suffixes, _ = find_tied_suffixes(data, suffixes, width)
    return np.searchsorted(suffixes, np.sort(tied_suffixes))


def byte_window_rule(width: int) -> WindowRule:
    """Build a rule for ``width``-byte windows that marks all occurrences of a duplicate, including the first."""
    return WindowRule(
        width,
        min((width + 1) // 2, _MINIMISER_BYTES),
        False,
        _byte_tokens,
        _find_repeated_windows,
    )


def _remove_byte_spans(batches: Batches) -> Iterator[BatchColumns]:
    for batch in iter_text_slices(batches):
        texts = Texts.of(batch["text"])
        spans = Spans.of(batch["spans"])
        n_rows = len(batch)
        n_bytes = texts.ends - texts.starts
        yield [
            batch["doc_id"],
            n_bytes,
            spans.covered(n_rows),
            spans.column(n_rows),
            texts.without(spans),
        ]


def remove_repeated_bytes(
    documents: DataFrame, width: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs elsewhere in the corpus.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences are
    removed, including the first. Duplicates are detected on the original input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges) and ``kept_bytes``,
    which is binary because a span may end inside a multi-byte character.

    A null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id, or with null ids, are separate documents. Other columns are ignored. Empty input
    returns no rows.
    """
    spans_df = with_repeated_spans(documents, byte_window_rule(width), bucket_bytes)
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary"
    return map_batches(spans_df, _remove_byte_spans, schema)


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and the SHA-256 of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
