"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.llm import jaccard
from airtally.llm.forest import LSHForestConfig
from airtally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    Document,
    collect_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
    split_words,
)

COLUMNS = ("doc_id", "class_id", "n_links")


def get_shingles(text: str | None) -> set:
    words = tuple(split_words((text or "").lower()))
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_classes(rows: list[Document]) -> tuple[list[set[int]], Counter]:
    """Return each row's cluster, as a set of row indices, and its number of near-duplicate links."""
    shingles = [get_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts.update((left, right))
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    return clusters, link_counts


def min_doc_id(rows: list[Document], members: set[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


def brute_force_jaccard_join(rows: list[Document]) -> Counter:
    clusters, link_counts = brute_force_classes(rows)
    return Counter(
        (row[0], min_doc_id(rows, clusters[n]), link_counts[n])
        for n, row in enumerate(rows)
    )


def test_clusters_and_link_counts_match_brute_force_on_edge_cases(spark):
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, make_edge_case_corpus()))
    )
    assert collect_multiset(clusters_df, *COLUMNS) == brute_force_jaccard_join(
        make_edge_case_corpus()
    )


def test_handles_skewed_cluster_transitive_chain_and_threshold_pairs(
    spark, large_input_plans
):
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 2) for seed in range(150)
    ] + 120 * [base_text]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Sharing 40 of 50 shingles meets the similarity threshold; sharing 39 does not.
    texts += [
        generate_text(seed, length)
        for seed in range(10, 110)
        for length in (54, 43 + seed % 2)
    ]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    assert collect_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows), block_texts=16),
        *COLUMNS,
    ) == brute_force_jaccard_join(rows)
    representatives = Counter(
        (doc_id,)
        for doc_id, class_id, _ in brute_force_jaccard_join(rows)
        if doc_id == class_id
    )
    assert (
        collect_multiset(
            drop_near_duplicates(make_documents_df(spark, rows), block_texts=4),
            "doc_id",
        )
        == representatives
    )


def test_deduplicating_large_cluster_takes_linear_work(spark, monkeypatch):
    tile_row_counts = []
    original_links = jaccard._links

    def spy_links(blocked, partners, forest):
        tile_row_counts.append(blocked.select(F.explode(partners)).count())
        return original_links(blocked, partners, forest)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    rows = [(doc_id, f"{generate_text(1, 300)} {doc_id}") for doc_id in range(400)]
    assert collect_multiset(
        drop_near_duplicates(make_documents_df(spark, rows), block_texts=4), "doc_id"
    ) == {(0,): 1}
    assert sum(tile_row_counts) < 10 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_edge_case_corpus()
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    clusters = {frozenset(members) for members in brute_force_classes(rows)[0]}
    assert deduplicated_df.columns == documents_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (min_doc_id(rows, members),) for members in clusters
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_jaccard_join(rows)


def test_prefix_depth_decreases_with_target_recall_and_measured_misses():
    assert [
        LSHForestConfig(target_recall=target).depth_for_recall({})
        for target in (0.99, 0.999, 0.99999)
    ] == [8, 7, 5]
    assert LSHForestConfig().depth_for_recall({8: 10**9}) == 8
    assert LSHForestConfig().depth_for_recall({8: 10**6, 3: 100}) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(trees=2).depth_for_recall({})


def test_probe_depths_match_theoretical_minhash_collision_rate():
    depths = (
        LSHForestConfig()
        .sign(pa.array([generate_text(seed, 54) for seed in range(5000)]))[1]
        .to_numpy()
    )
    assert np.mean(depths == 8) == pytest.approx(1 - (1 - 0.8**8) ** 32, abs=0.003)


def test_jaccard_join_matches_brute_force(spark, corpus_dir, corpus_rows):
    assert collect_multiset(
        jaccard_join(spark, corpus_dir), *COLUMNS
    ) == brute_force_jaccard_join(corpus_rows)
