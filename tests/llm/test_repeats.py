"""Tests for substring and suffix deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm import superkmers
from airtally.llm.corpus import with_document_keys
from airtally.llm.substrings import (
    remove_repeated_passages,
    substring_dedup,
    word_window_rule,
)
from airtally.llm.suffixes import (
    byte_window_rule,
    remove_repeated_bytes,
    suffix_dedup,
    find_tied_suffixes,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    Document,
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    flags_to_spans,
    with_clashing_columns,
    split_words,
)

PASSAGE_COLUMNS = ("doc_id", "n_words", "n_removed", "spans", "kept_text")
BYTE_COLUMNS = ("doc_id", "n_bytes", "n_removed", "spans", "kept_bytes")


def brute_force_passage_dedup(rows: list[Document], width: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = split_words(text)
        removal_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(window)
        kept_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(removal_mask),
            flags_to_spans(removal_mask),
            kept_text,
        )
    return Counter(results[row] for row in rows)


def brute_force_byte_dedup(rows: list[Document], width: int) -> Counter:
    encoded = {row: (row[1] or "").encode() for row in rows}
    window_counts = Counter(
        data[offset : offset + width]
        for data in encoded.values()
        for offset in range(len(data) - width + 1)
    )
    results = Counter()
    for row in rows:
        data = encoded[row]
        removal_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = [True] * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[
            row[0],
            len(data),
            sum(removal_mask),
            flags_to_spans(removal_mask),
            kept_bytes,
        ] += 1
    return results


def make_boilerplate_corpus() -> list[Document]:
    """Build a corpus where a third of the texts are exact duplicates and the rest share a line and a passage."""
    shared_line = generate_text(1, 9)
    shared_passage = generate_text(2, 50)
    duplicate_text = generate_text(3, 70)
    return [
        (
            n,
            (
                duplicate_text
                if n % 3 == 0
                else f"{generate_text(n + 10, 20)} {shared_line} {generate_text(n + 5000, 20)} {shared_passage} {generate_text(-n, 9)}"
            ),
        )
        for n in range(1500)
    ]


@pytest.mark.parametrize("width", [1, 20])
def test_passage_dedup_keeps_first_occurrence_on_edge_cases(spark, width):
    rows = (
        make_edge_case_corpus()
        if width == 20
        else [(n, generate_text(n, 30)) for n in range(20)]
    )
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), width
    )
    assert collect_multiset(result_df, *PASSAGE_COLUMNS) == brute_force_passage_dedup(
        rows, width
    )


@pytest.mark.parametrize("width", [13, 200])
def test_byte_dedup_removes_repeated_windows_on_edge_cases(spark, width):
    result_df = remove_repeated_bytes(
        with_clashing_columns(make_documents_df(spark, make_edge_case_corpus())), width
    )
    assert collect_multiset(result_df, *BYTE_COLUMNS) == brute_force_byte_dedup(
        make_edge_case_corpus(), width
    )


def test_dedup_matches_brute_force_on_two_word_vocabulary(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    assert collect_multiset(
        remove_repeated_passages(make_documents_df(spark, rows), 13), *PASSAGE_COLUMNS
    ) == brute_force_passage_dedup(rows, 13)
    assert collect_multiset(
        remove_repeated_bytes(make_documents_df(spark, rows), 29), *BYTE_COLUMNS
    ) == brute_force_byte_dedup(rows, 29)


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    rows = [(1, f"{generate_text(1, 30)} left"), (1, f"{generate_text(1, 30)} right")]
    assert collect_multiset(
        remove_repeated_passages(make_documents_df(spark, rows)), "n_removed"
    ) == {(0,): 1, (30,): 1}


def test_small_buckets_and_hot_minimisers_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(superkmers, "MAX_TASKS", 5)
    rows = make_boilerplate_corpus()
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeated_passages(documents_df, bucket_bytes=200_000)
    assert collect_multiset(
        deduplicated_df, *PASSAGE_COLUMNS
    ) == brute_force_passage_dedup(rows, 20)
    assert collect_multiset(
        remove_repeated_bytes(documents_df, bucket_bytes=200_000), *BYTE_COLUMNS
    ) == brute_force_byte_dedup(rows, 200)


@pytest.mark.parametrize("rule", [word_window_rule(20), byte_window_rule(200)])
def test_hot_minimiser_detection_reduces_boilerplate_skew(spark, rule):
    keyed_df = with_document_keys(make_documents_df(spark, make_boilerplate_corpus()))
    (batch,) = keyed_df.toArrow().combine_chunks().to_batches()

    def max_distinct_runs_per_key(hot_minimisers: np.ndarray) -> int:
        runs, keys = superkmers._split_into_runs(batch, rule, hot_minimisers)
        counts_by_key = (
            pa.table({"key": keys, "run": runs.packed})
            .group_by("key")
            .aggregate([("run", "count_distinct")])
        )
        return max(counts_by_key["run_count_distinct"].to_pylist())

    assert max_distinct_runs_per_key(np.empty(0, np.uint64)) > 900
    assert (
        max_distinct_runs_per_key(
            superkmers.find_hot_minimisers(keyed_df, rule, 20_000)
        )
        < 400
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_multiset(
            remove_repeated_passages(make_documents_df(spark, [])), *PASSAGE_COLUMNS
        )
        == {}
    )
    assert (
        collect_multiset(
            remove_repeated_bytes(make_documents_df(spark, [])), *BYTE_COLUMNS
        )
        == {}
    )


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=20, max_size=200).map(bytes),
    st.integers(1, 20),
)
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    tied_offsets, is_group_start = find_tied_suffixes(
        data, np.arange(len(windows)), depth
    )
    expected = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[start] for start in tied_offsets] == expected
    assert [windows[start] for start in tied_offsets[is_group_start]] == sorted(
        set(expected)
    )


def test_substring_dedup_matches_reference_sql(spark, corpus_dir):
    assert (
        assert_matches_sql(
            substring_dedup(spark, corpus_dir), "substring_dedup", corpus_dir
        )
        > 0
    )


def test_suffix_dedup_digests_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = Counter(
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_byte_dedup(
            corpus_rows, 200
        )
    )
    assert (
        collect_multiset(
            suffix_dedup(spark, corpus_dir),
            "doc_id",
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
