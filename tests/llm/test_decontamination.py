"""Tests for the FM-index and benchmark contamination detection against brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.decontamination import benchmark_contamination, find_contamination
from airtally.llm.fm_index import FMIndex, suffix_array
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    Document,
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    flags_to_spans,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "word_spans", "item_ids", "contaminated")


def normalize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows: list[Document], items: list[Document]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = normalize_words(text)
        hit_mask = [False] * len(words)
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        results[
            doc_id,
            len(words),
            sum(hit_mask),
            flags_to_spans(hit_mask),
            tuple(sorted(map(str, matched_ids - {None}))),
            any(hit_mask),
        ] += 1
    return results


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=5), min_size=1, max_size=8
    ),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, phrases, stride):
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    symbols = np.array(
        [symbol if symbol in text else 0 for phrase in phrases for symbol in phrase]
    )
    lengths = np.array([len(phrase) for phrase in phrases])
    phrase_ids, positions = FMIndex(np.array(text, np.int32), stride).find(
        symbols, lengths_to_offsets(lengths)[:-1], lengths
    )
    assert sorted(zip(phrase_ids, positions)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_bytes": 400}])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    items = [
        (9, generate_text(2, 60)),
        (10, generate_text(2, 12)),
        (10, generate_text(2, 12)),
        (10, generate_text(1, 10)),
        (2, "ONE!"),
        (3, "tac, toe; tic"),
        (4, None),
        (5, " ... "),
        (None, generate_text(8, 15)),
        (6, generate_text(77, 30)),
        (7, "one two"),
        (8, "🙂 日本語"),
    ]
    documents = with_clashing_columns(make_documents_df(spark, make_edge_case_corpus()))
    result = find_contamination(
        documents,
        make_documents_df(spark, items, "item_id"),
        carry=("doc_id", "item_ids"),
        **sizes,
    )
    assert collect_multiset(result, *COLUMNS) == brute_force_contamination(
        make_edge_case_corpus(), items
    )


def test_removes_matched_spans_from_original_text(spark):
    documents = make_documents_df(
        spark, [(1, "Añ intro. What IS two,\nplus two? The end"), (2, "Nothing here")]
    )
    items = make_documents_df(
        spark, [(1, "what is two"), (2, "two plus two")], "item_id"
    )
    assert collect_multiset(
        find_contamination(documents, items), "doc_id", "byte_spans", "clean_text"
    ) == Counter([(1, ((11, 32),), "Añ intro. ? The end"), (2, (), None)])


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        collect_multiset(
            find_contamination(
                make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
            ),
            *COLUMNS,
        )
        == {}
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
    )
    assert collect_multiset(result, *COLUMNS) == {(1, 2, 0, (), (), False): 1}


def test_benchmark_contamination_matches_brute_force_and_sql(
    spark, corpus_dir, corpus_rows
):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, _, item_ids, contaminated in brute_force_contamination(
            corpus_rows, items
        )
    )
    result = benchmark_contamination(spark, corpus_dir)
    assert (
        collect_multiset(
            result,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row[-1] for row in expected)
    assert_matches_sql(result, "benchmark_contamination", corpus_dir)
