"""Fixtures that provide the smallest sample corpus as a directory path and as Python tuples."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Document


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
