"""Quality filters based on repetition coverage: the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    span_coverage_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    duplicate_indices,
    rolling_hashes,
)
from airtally.llm.batches import BatchColumns, with_text_metrics
from airtally.llm.corpus import read_table
from airtally.llm.texts import NON_NEWLINE_TABLE, Texts, Words

_SYMBOL_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)
_FILTER_RESULT_COLUMNS = ("base_failed", "reasons", "kept")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text. Each share is a fraction of the total characters in its words.

    Coverage includes the first occurrence of an n-gram. The defaults accept a short text that begins and
    ends with the same line of boilerplate.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: tuple[tuple[int, float], ...] = (
        (3, 0.6),
        (4, 0.5),
        (5, 0.45),
        (6, 0.4),
        (8, 0.35),
        (10, 0.3),
    )
    max_line_share: float = 0.2
    max_symbol_share: float = 0.08


def _word_char_counts(texts: Texts, words: Words) -> np.ndarray:
    """Count the code points in each word: its byte length minus its UTF-8 continuation bytes."""
    continuation_positions = np.flatnonzero(texts.byte_values & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.starts, continuation_positions, "right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _count_duplicate_lines(
    texts: Texts, words: Words, char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the characters in their words."""
    lines = texts.words(NON_NEWLINE_TABLE)
    char_offsets = lengths_to_offsets(char_counts)
    line_chars = (
        char_offsets[np.searchsorted(words.starts, lines.ends)]
        - char_offsets[np.searchsorted(words.starts, lines.starts)]
    )
    _, first_indices = np.unique(
        lengths_to_segment_ids(lines.counts) << 32 | lines.numbered()[0],
        return_index=True,
    )
    line_chars[first_indices] = 0
    return segment_sums(line_chars > 0, lines.offsets), segment_sums(
        line_chars, lines.offsets
    )


def _repeated_ngram_masks(words: Words, lengths: set[int]) -> dict[int, np.ndarray]:
    """Return, for each n-gram length, a mask of the words covered by an n-gram repeated within the same text."""
    text_ids = lengths_to_segment_ids(words.counts)
    # Salt word hashes with the text index so that a single sort handles all texts.
    salted_hashes = words.hashes() ^ mix64(np.arange(len(words.counts)))[text_ids]
    text_ends = words.offsets[1:][text_ids]
    starts, masks = np.arange(len(salted_hashes)), {}
    for length in sorted(lengths):
        # Any prefix of a repeated n-gram is also repeated, so only the previous length's matches are candidates.
        starts = starts[starts + length <= text_ends[starts]]
        starts = starts[
            duplicate_indices(rolling_hashes(salted_hashes, length)[starts])
        ]
        masks[length] = span_coverage_mask(starts, starts + length, len(salted_hashes))
    return masks


def _compute_quality_metrics(
    column: pa.Array, window: int, lengths: list[int]
) -> BatchColumns:
    texts = Texts.of(column)
    words = texts.words()
    char_counts = _word_char_counts(texts, words)
    symbol_positions = np.flatnonzero(
        np.frombuffer(texts.data.translate(_SYMBOL_TABLE), bool)
    )
    ngram_masks = _repeated_ngram_masks(words, {window, *lengths})
    return [
        words.counts,
        segment_sums(char_counts, words.offsets),
        np.searchsorted(symbol_positions, texts.ends)
        - np.searchsorted(symbol_positions, texts.starts),
        *_count_duplicate_lines(texts, words, char_counts),
        segment_sums(ngram_masks[window], words.offsets),
        *(
            segment_sums(char_counts * ngram_masks[length], words.offsets)
            for length in lengths
        ),
    ]


def evaluate_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute repetition metrics for each text and evaluate the quality rules. Requires no shuffle.

    Words are split on ASCII whitespace, and n-grams are compared by 64-bit rolling hashes. Returns the ``carry``
    columns plus:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line, and their word characters;
    - ``n_repeat_words``: words in windows of ``repeat_window`` words that occur more than once;
    - ``dup_<n>gram_chars`` for each length in ``thresholds``: characters in n-grams that occur more than once;
    - ``base_failed`` (too few words, or too many repeated words), ``reasons`` (all failed rules) and ``kept``.

    A null or empty text has all counts 0 and fails as too short. Rows are evaluated independently, so null ids and
    duplicate rows need no special handling. Result columns replace ``carry`` columns of the same name. Empty input
    returns no rows.
    """
    lengths = [length for length, _ in thresholds.max_ngram_shares]
    metric_columns = [
        *_BASE_COUNT_COLUMNS,
        *(f"dup_{length}gram_chars" for length in lengths),
    ]
    metrics_df = with_text_metrics(
        documents,
        partial(
            _compute_quality_metrics, window=thresholds.repeat_window, lengths=lengths
        ),
        ", ".join(f"{name} bigint" for name in metric_columns),
        [name for name in carry if name.lower() not in _FILTER_RESULT_COLUMNS],
    )

    def exceeds_share(count_column: str, max_share: float) -> Column:
        return F.col(count_column) > max_share * F.col("word_chars")

    base_rules = {
        "too_short": F.col("n_words") < thresholds.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * F.col("n_words"),
    }
    rules = {
        **base_rules,
        **{
            f"repeated_{n}grams": exceeds_share(f"dup_{n}gram_chars", share)
            for n, share in thresholds.max_ngram_shares
        },
        "repeated_lines": exceeds_share("dup_line_chars", thresholds.max_line_share),
        "symbols": exceeds_share("n_symbols", thresholds.max_symbol_share),
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, F.lit(name)) for name, failed in rules.items()))
    )
    result_exprs = (
        base_rules["too_short"] | base_rules["repeated_words"],
        reasons,
        F.size(reasons) == 0,
    )
    return metrics_df.withColumns(dict(zip(_FILTER_RESULT_COLUMNS, result_exprs)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics, the rules it fails, and whether it is kept."""
    quality_df = evaluate_quality(read_table(spark, sf_dir)).withColumn(
        "reasons", F.array_join("reasons", ",")
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_columns,
        *(name for name in quality_df.columns if name not in leading_columns),
    )
