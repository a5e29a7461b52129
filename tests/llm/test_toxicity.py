"""Tests for the block-max index against brute-force search, and for toxicity scoring on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm.block_max import BlockMaxIndex, SparseVectors
from airtally.llm.corpus import read_table
from airtally.llm.toxicity import (
    KnnConfig,
    fit_sigmoid,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)

LABELS = "doc_id bigint, toxic int"


def to_sparse(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(len(dense), *np.nonzero(dense), dense[dense > 0])


def make_labelled_corpus() -> tuple[list, list]:
    """Return rows and labels where every fourth text is toxic. ``grunk`` and ``vexil`` are synthetic insults; ``plez`` is benign."""
    marker_terms = (
        "grunk",
        "plez",
        "plez plez",
        "",
        "vexil vexil grunk",
        "plez",
        "",
        "",
    )
    rows = [
        (10_000 + n, f"{generate_text(n, 30)} {marker_terms[n % 8]}")
        for n in range(240)
    ]
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]


@pytest.mark.parametrize(
    "examples, density, block_size",
    [(0, 0.1, 4), (3, 0.1, 4), (700, 0.03, 8), (700, 0.5, 64)],
)
def test_index_returns_exact_top_k_by_dot_product(examples, density, block_size):
    rng = np.random.default_rng(examples)
    # Small integer weights produce many exact ties.
    vectors = rng.choice(
        [0.0, 1.0, 2.0], (examples + 900, 40), p=[1 - density, density / 2, density / 2]
    )
    indexed_vectors = vectors[:examples]
    query_vectors = vectors[examples:]
    neighbours, dot_products = BlockMaxIndex.of(
        to_sparse(indexed_vectors), 40, block_size
    ).nearest(to_sparse(query_vectors), 5)
    for neighbour_ids, scores, reference_scores in zip(
        neighbours, dot_products, query_vectors @ indexed_vectors.T
    ):
        expected_top_k = [
            (n, reference_scores[n])
            for n in np.argsort(-reference_scores, kind="stable")[:5]
            if reference_scores[n] > 0
        ]
        assert list(zip(neighbour_ids, scores)) == expected_top_k + [(-1, 0)] * (
            5 - len(expected_top_k)
        )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.uniform(-1, 1, 50_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-2.5 * margins + 1))
    assert fit_sigmoid(margins, labels) == pytest.approx((2.5, -1), abs=0.1)


def test_handles_edge_cases_and_ranks_evidence_by_tf_idf_cosine(spark):
    rows, labels = make_labelled_corpus()
    rows += [
        *make_edge_case_corpus(),
        (-1, f"{generate_text(1, 50_000)} GRUNK!"),
        (-2, "grunk, vexil"),
        (-3, "plez"),
    ]
    labels += [(None, 1), (10_001, None), (10_000, 0), (10_004, 1), (99, 1)]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    scored_rows = score_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        -2,
        *range(10_000, 10_240, 4),
    }

    evidence = {row.doc_id: row.evidence for row in scored_rows}
    # Each of the two insults contributes two features: the word and its stem.
    idf = 2**0.5 * (1 + np.log((1 + len(rows)) / (1 + np.array([62, 31]))))
    query_vector = np.array([*idf, 2**0.5, 0])
    example_vector = np.array([*idf * [1, 1 + np.log(2)], 0, 33**0.5])
    expected_cosine = pytest.approx(
        query_vector
        @ example_vector
        / np.linalg.norm(query_vector)
        / np.linalg.norm(example_vector)
    )
    assert evidence[-2] == [
        (doc_id, 1, expected_cosine) for doc_id in range(10_004, 10_084, 8)
    ]
    assert [
        {neighbour.toxic for neighbour in evidence[doc_id]} for doc_id in (-1, -3)
    ] == [{1}, {0}]
    assert evidence[None] == []


def test_respects_limit_on_indexed_examples(spark):
    rows, labels = make_labelled_corpus()
    scored_df = score_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABELS),
        KnnConfig(500, 40),
    )
    assert 0 < scored_df.select(F.explode("evidence.doc_id")).distinct().count() <= 40


def test_learns_term_from_three_toxic_examples(spark):
    rows = [(n, f"{generate_text(n, 30)} {'grunk' * (n < 3)}") for n in range(20)]
    labels_df = spark.createDataFrame([(n, int(n < 3)) for n in range(20)], LABELS)
    unseen_rows = [
        (100, f"{generate_text(100, 30)} grunk"),
        (101, generate_text(101, 30)),
    ]
    toxic_row, benign_row = (
        score_toxicity(make_documents_df(spark, rows + unseen_rows), labels_df)
        .filter("doc_id >= 100")
        .sort("doc_id")
        .collect()
    )
    assert {neighbour.doc_id for neighbour in toxic_row.evidence} == {0, 1, 2}
    assert toxic_row.score > benign_row.score and not benign_row.predicted


def test_handles_empty_documents_and_empty_labels(spark):
    assert (
        score_toxicity(
            make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABELS)
        ).collect()
        == []
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "word")]), spark.createDataFrame([], LABELS)
    )
    assert collect_multiset(
        scored_df.withColumn("score", F.round("score", 2)), "*"
    ) == {(1, 0.12, 0, ()): 1}


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )
