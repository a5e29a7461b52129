"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from airtally.llm.corpus import DOCUMENT_COLUMNS
from airtally.llm.tokens import read_token_files
from airtally.tables.scratch import materialize
from tests.llm.corpora import (
    collect_multiset,
    replace_random_words,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(spark, storage) -> str:
    make_documents_df(
        spark, [(1, generate_text(9000, 15)), (None, None)], "item_id"
    ).write.parquet(f"{storage}/benchmark.parquet")
    return storage


def ids_after_each_stage(documents_df: DataFrame, data_dir: str) -> list[Counter]:
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(documents_df.columns) == DOCUMENT_COLUMNS
        documents_df = materialize(
            stage(
                documents_df.sparkSession, with_clashing_columns(documents_df), data_dir
            ),
            name,
        )
        ids_by_stage.append(Counter(row.doc_id for row in documents_df.collect()))
    return ids_by_stage


def test_each_stage_removes_expected_documents(spark, folder):
    clean = [
        (n, generate_text(n, 60), "xx", "large" if n < 45 else "small", 1)
        for n in range(60)
    ]
    clean += [
        (None, generate_text(70, 60), None, "small", None),
        (71, generate_text(71, 900), None, None, None),
    ]
    low_quality = [
        (100, None, None, None, None),
        (101, "", "xx", "large", 0),
        (102, "spam " * 100_000, "xx", "large", 1),
    ]
    duplicates = [
        clean[3],
        (200, clean[4][1], "xx", "small", 1),
        (201, replace_random_words(clean[-1][1], 1, 3), "xx", "small", 1),
    ]
    contaminated = [
        (300, f"{generate_text(300, 60)} {generate_text(9000, 12)}", "xx", "large", 1)
    ]
    documents_df = spark.createDataFrame(
        clean + low_quality + duplicates + contaminated, SCHEMA
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = (
        ids_after_each_stage(documents_df, folder)
    )

    assert filtered_ids == Counter(row[0] for row in clean + duplicates + contaminated)
    assert deduplicated_ids == Counter(row[0] for row in clean + contaminated)
    assert decontaminated_ids == Counter(row[0] for row in clean)
    assert set(mixed_ids) < set(decontaminated_ids)
    assert (
        sum(mixed_ids[n] for n in range(45)) < 45
        and sum(mixed_ids[n] for n in range(45, 60)) > 15
    )
    assert written_ids == mixed_ids


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES).values(), [2, 2, 5, 2, 5]))
)
def test_each_stage_handles_nulls_and_duplicate_rows_in_isolation(
    spark, folder, stage, kept
):
    rows = 2 * [(None,) * 5, (1, generate_text(1, 30), None, None, None)] + [
        (2, "", "", "", 0)
    ]
    assert stage(spark, spark.createDataFrame(rows, SCHEMA), folder).count() == kept


def test_all_stages_handle_empty_corpus(spark, folder):
    assert ids_after_each_stage(spark.createDataFrame([], SCHEMA), folder) == 5 * [
        Counter()
    ]


def test_end_to_end_run_writes_contiguous_token_offsets(spark, corpus_dir, storage):
    corpus_pipeline.main([corpus_dir, f"{storage} with spaces"])
    token_ranges = sorted(
        collect_multiset(
            read_token_files(spark, f"{storage} with spaces"), "start", "n_tokens"
        )
    )
    assert len(token_ranges) > 100
    assert [start for start, _ in token_ranges] == [
        0,
        *(start + n_tokens for start, n_tokens in token_ranges[:-1]),
    ]
