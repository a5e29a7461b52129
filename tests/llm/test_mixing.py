"""Tests for temperature mixing: the exponent meets its target and sampled token counts match the source weights."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_sources,
    temperature_mix,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ("web", "web", "web", "web", "web", "books", "books", "news", "news", None)
ROWS = [
    (doc_id, "word " * (5 + doc_id % 23), SOURCES[doc_id % 10]) for doc_id in range(900)
]


def entropy(sizes: np.ndarray, exponent: float) -> float:
    weights = sizes**exponent / (sizes**exponent).sum()
    return -(weights * np.log(weights)).sum()


def test_exponent_meets_entropy_target_or_epoch_limit():
    distinct_sizes = np.array([100.0, 9000.0])
    source_counts = np.array([3.0, 1.0])
    sizes = np.array([100.0, 100.0, 100.0, 9000.0])
    unconstrained_exponent = choose_exponent(
        distinct_sizes, source_counts, 9300, MixtureConfig(evenness=0.5, max_epochs=100)
    )
    assert entropy(sizes, unconstrained_exponent) == pytest.approx(
        (entropy(sizes, 1) + np.log(4)) / 2
    )
    constrained_exponent = choose_exponent(
        distinct_sizes, source_counts, 9300, MixtureConfig(evenness=0.5, max_epochs=2)
    )
    assert constrained_exponent > unconstrained_exponent
    assert 9300 * 100**constrained_exponent / (
        sizes**constrained_exponent
    ).sum() == pytest.approx(2 * 100)
    with pytest.raises(ValueError, match="cannot fill"):
        choose_exponent(
            distinct_sizes, source_counts, 20_000, MixtureConfig(max_epochs=2)
        )


def test_each_source_fills_quota_with_full_epochs_and_blocks(spark, large_input_plans):
    config = MixtureConfig(max_epochs=4, budget=20_000, block_tokens=200)
    samples = mix_sources(spark.createDataFrame(ROWS, SCHEMA), config).collect()
    tokens_by_source = {
        source: sum(
            len(text.split()) for _, text, row_source in ROWS if row_source == source
        )
        for source in set(SOURCES)
    }
    raw_weights = {
        source: total ** samples[0].exponent
        for source, total in tokens_by_source.items()
    }
    for source, total in tokens_by_source.items():
        source_samples = [sample for sample in samples if sample.source == source]
        assert source_samples[0].weight == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
        quota = round(source_samples[0].weight * 20_000)
        assert quota - 27 < sum(sample.n_tokens for sample in source_samples) <= quota
        sample_counts = Counter(sample.doc_id for sample in source_samples)
        assert {sample_counts[row[0]] for row in ROWS if row[2] == source} == {
            quota // total,
            quota // total + 1,
        }

    blocks = defaultdict(set)
    for sample in samples:
        if sample.source is None:
            blocks[sample.epoch, sample.position].add(sample.doc_id)
    first_epoch, second_epoch, last_epoch = (
        [blocks[key] for key in sorted(blocks) if key[0] == epoch] for epoch in range(3)
    )
    assert first_epoch != second_epoch and sorted(map(min, first_epoch)) == sorted(
        map(min, second_epoch)
    )
    assert all(block in first_epoch for block in last_epoch[:-1])


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = spark.createDataFrame(ROWS, SCHEMA)
    baseline = collect_multiset(mix_sources(documents_df), "doc_id", "epoch")
    assert (
        collect_multiset(mix_sources(documents_df.repartition(5)), "doc_id", "epoch")
        == baseline
    )
    assert (
        collect_multiset(
            mix_sources(documents_df, MixtureConfig(seed=1)), "doc_id", "epoch"
        )
        != baseline
    )


def test_single_null_source_keeps_all_non_blank_edge_cases(spark):
    documents_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_corpus())
    ).withColumn("source", F.lit(None).cast("string"))
    mixed_df = mix_sources(documents_df, carry=("doc_id", "epoch", "block"))
    expected = Counter(
        (doc_id, len(split_words(text)), 0, "clash")
        for doc_id, text in make_edge_case_corpus()
        if split_words(text)
    )
    assert (
        collect_multiset(mixed_df, "doc_id", "n_tokens", "epoch", "block") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_temperature_mix_stays_within_token_budget(spark, corpus_dir, corpus_rows):
    samples = temperature_mix(spark, corpus_dir).collect()
    budget = sum(len(split_words(text)) for _, text in corpus_rows)
    assert 0.8 * budget < sum(sample.n_tokens for sample in samples) <= budget
    assert {sample.epoch for sample in samples} == {0, 1}
