"""Tests shared by all operators: tasks are self-contained, safe to retry and tolerant of invalid UTF-8."""

import io
import pickle

import pytest
from pyspark import TaskContext
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from airtally.llm.decontamination import benchmark_contamination
from airtally.llm.jaccard import jaccard_join
from airtally.llm.language import language_id
from airtally.llm.licenses import license_scan
from airtally.llm.mixing import temperature_mix
from airtally.llm.quality import quality_rules
from airtally.llm.substrings import substring_dedup
from airtally.llm.suffixes import suffix_dedup
from airtally.llm.tokens import token_planes
from airtally.llm.toxicity import toxicity_scores
from tests.llm.corpora import collect_multiset, make_documents_df, generate_text

PYTHON_UDF_TASKS = [
    benchmark_contamination,
    jaccard_join,
    language_id,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_planes,
    toxicity_scores,
]


class NoPackageUnpickler(pickle.Unpickler):
    """Unpickler that simulates an executor without the airtally package installed."""

    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith("airtally"), f"a task needs {module}.{name}"
        return str if "broadcast" in module else super().find_class(module, name)


@pytest.fixture(scope="module")
def broken_corpus(spark, tmp_path_factory) -> str:
    """Write three documents with injected invalid UTF-8 bytes and return the corpus directory."""
    data_dir = tmp_path_factory.mktemp("broken")
    invalid_utf8 = F.unhex(F.lit("80FF20C3")).cast("string")
    documents_df = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(1, 51)), (3, "")]
    )
    columns = {
        "text": F.concat(invalid_utf8, "text", invalid_utf8),
        "lang": F.lit("xx"),
        "source": F.lit("web"),
    }
    documents_df.withColumns(columns).write.parquet(f"{data_dir}/documents.parquet")
    documents_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    documents_df.selectExpr("doc_id", "int(doc_id % 2) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", [*PYTHON_UDF_TASKS, license_scan, temperature_mix])
def test_tasks_handle_invalid_utf8_and_are_self_contained(
    spark, broken_corpus, monkeypatch, query
):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, task):
        pickled_tasks.append(original_dumps(serializer, task))
        return pickled_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    assert query(spark, broken_corpus).toArrow().num_rows == 3
    assert bool(pickled_tasks) == (query in PYTHON_UDF_TASKS)
    for pickled_task in pickled_tasks:
        NoPackageUnpickler(io.BytesIO(pickled_task)).load()


@pytest.mark.parametrize(
    "query", [jaccard_join, language_id, substring_dedup, token_planes, toxicity_scores]
)
def test_task_retries_are_idempotent(spark, corpus_dir, monkeypatch, query):
    baseline_df = query(spark, corpus_dir)
    expected = collect_multiset(baseline_df, "*")
    original_map_in_arrow = type(baseline_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up failure")

        return original_map_in_arrow(df, run_then_fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", flaky_map_in_arrow)
    assert collect_multiset(query(spark, corpus_dir), "*") == expected
