"""Tests for lossless token file round trips, using whole-text tokenization as the reference."""

import random
import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm.encoding import CachingEncoder, TokenizerConfig
from airtally.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from airtally.llm.tokens import read_token_files, token_planes, write_token_files
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_corpus,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def word_bpe() -> TokenizerConfig:
    return TokenizerConfig.load("word_bpe_49k.json", end_id=1, wordwise=True)


def serialize_token_file(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for chunk in np.array_split(ids, 3):
        writer.append(pa.array([7]), np.array([len(chunk)]), chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def packed_ids(vocabulary: TokenizerConfig, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


@given(st.integers(1, 32), st.sampled_from([1, 8]), st.integers(1, 40), st.data())
def test_any_token_range_round_trips(id_bits, plane_bits, block_ids, data):
    ids = np.array(
        data.draw(st.lists(st.integers(0, 2**id_bits - 1), max_size=100)), np.uint32
    )
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_file(ids, PlaneLayout(id_bits, plane_bits, block_ids))
        )
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.read(0, reader.n_tokens).tolist() == ids.tolist()
    assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_plane_encoding_compresses_better_than_plain_zstd():
    ids = np.random.default_rng(0).zipf(1.3, 200_000).astype(np.uint32) % 50_000
    assert len(serialize_token_file(ids, PlaneLayout(16))) < 0.9 * len(
        zstandard.compress(ids.tobytes())
    )


def test_rejects_corrupt_files_and_out_of_range_ids():
    # Simulate corruption in two ways: flip one bit in a plane too random to compress, and truncate the file.
    data = bytearray(
        serialize_token_file(
            np.random.default_rng(0).integers(0, 256, 100, np.uint32), PlaneLayout(8)
        )
    )
    data[50] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        PlaneReader(pa.BufferReader(data)).read(0, 100)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(ValueError, match="more than 8 bits"):
        serialize_token_file(np.array([256], np.uint32), PlaneLayout(8))


def test_wordwise_encoding_matches_whole_text_encoding(word_bpe):
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0 ́ͅ\0\1'.,7Σςİaé한가🙂",
        "'s",
        "'ll",
        "<|endoftext|>",
        "The",
    ]
    rng = random.Random(1)
    word_encoder = CachingEncoder(word_bpe)
    text_encoder = CachingEncoder(replace(word_bpe, wordwise=False))
    for _ in range(3):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=i % 30)) for i in range(900)]
        )
        assert [array.tolist() for array in word_encoder.encode(texts)] == [
            array.tolist() for array in text_encoder.encode(texts)
        ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_cases_round_trip_in_doc_id_order(spark, storage, word_bpe, plane_bits):
    vocabulary = (
        word_bpe
        if plane_bits == 8
        else TokenizerConfig.load("byte_bpe_50k.json", end_id=50256)
    )
    rows = make_edge_case_corpus()
    write_token_files(
        with_clashing_columns(make_documents_df(spark, rows)),
        storage,
        vocabulary,
        plane_bits,
        block_ids=1000,
    )
    Path(storage, "shard-0000000-lost.planes").write_bytes(b"left by a failed attempt")
    stored_rows = read_token_files(spark, storage).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert {(row.doc_id, bytes(row.ids)) for row in stored_rows} == set(
        zip(doc_ids, packed_ids(vocabulary, texts))
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) // 4 for row in stored_rows)
    )


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(
    spark, storage, word_bpe
):
    write_token_files(make_documents_df(spark, []), storage, word_bpe)
    assert read_token_files(spark, storage).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, [(1, "late")]), storage, word_bpe)


def test_token_planes_checksums_match_reference_tokenizer(
    spark, corpus_dir, corpus_rows, word_bpe
):
    doc_ids, texts = zip(*sorted(corpus_rows))
    packed_tokens = packed_ids(word_bpe, texts)
    token_counts = [len(ids) // 4 for ids in packed_tokens]
    expected = list(
        zip(
            doc_ids,
            accumulate(token_counts, initial=0),
            token_counts,
            map(zlib.crc32, packed_tokens),
        )
    )
    assert sorted(map(tuple, token_planes(spark, corpus_dir).collect())) == expected
