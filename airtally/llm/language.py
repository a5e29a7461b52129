"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import lengths_to_offsets, rolling_hashes, run_start_mask
from airtally.llm.batches import (
    Batches,
    BatchColumns,
    with_text_metrics,
    map_batches,
    iter_text_slices,
)
from airtally.llm.corpus import in_fold, read_table

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHARS_PER_CHUNK = 2**16
_LANGUAGES_PER_FLUSH = 32
_MAX_MODEL_BYTES = 256 * 2**20


class NgramConfig(NamedTuple):
    """Feature hashing settings: character n-grams of the given ``lengths`` are hashed into ``2 ** bits`` buckets."""

    lengths: tuple[int, ...] = (1, 2, 3)
    bits: int = 18


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: a log prior per language, and a language-by-bucket matrix of log-likelihoods."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    features: NgramConfig


def _normalize_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points, each text's offset, and a mask of texts containing a letter.

    Letters are lowercased and combining marks are kept. Runs of other characters collapse to a single space, and each
    text is padded with a space at both ends.
    """
    padded = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    distinct_codes = np.flatnonzero(np.bincount(codes))
    char_map = np.full(distinct_codes[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(distinct_codes[-1] + 1, bool)
    for code in distinct_codes:
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    has_letter = np.logical_or.reduceat(is_letter.take(codes), starts)
    codes = char_map.take(codes)
    keep_mask = (codes != _SPACE) | run_start_mask(codes)
    keep_mask[starts] = True
    return (
        codes[keep_mask],
        lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64)),
        has_letter,
    )


def _hashed_ngrams(
    codes: np.ndarray, offsets: np.ndarray, features: NgramConfig
) -> Iterator[np.ndarray]:
    """Yield the packed key ``text_id << bits | bucket`` of every n-gram, in bounded-size chunks."""
    for start in range(0, len(codes), _CHARS_PER_CHUNK):
        chunk = codes[start : start + _CHARS_PER_CHUNK + max(features.lengths) - 1]
        sizes = np.diff(np.clip(offsets - start, 0, len(chunk)))
        text_keys = np.repeat(np.arange(len(sizes)) << features.bits, sizes)
        packed_keys = []
        for length in features.lengths:
            buckets = (
                rolling_hashes(chunk, length)[:_CHARS_PER_CHUNK] >> 64 - features.bits
            ).view(np.int64)
            start_keys = text_keys[: len(buckets)]
            packed_keys.append(
                (start_keys | buckets)[
                    start_keys == text_keys[length - 1 :][: len(buckets)]
                ]
            )
        yield np.concatenate(packed_keys)


def _count_ngrams(batches: Batches, features: NgramConfig) -> Iterator[BatchColumns]:
    """Yield one partition's partial n-gram counts per language and bucket."""
    num_buckets = 2**features.bits
    counts = defaultdict(partial(np.zeros, num_buckets, np.int64))

    def flush() -> Iterator[BatchColumns]:
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]

    for batch in iter_text_slices(batches):
        for language in batch["lang"].unique().to_pylist():
            if language not in counts and len(counts) >= _LANGUAGES_PER_FLUSH:
                yield from flush()
            codes, offsets, _ = _normalize_code_points(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for packed_keys in _hashed_ngrams(codes, offsets, features):
                np.add.at(counts[language], packed_keys & num_buckets - 1, 1)
    yield from flush()


def train_language_model(
    examples: DataFrame, features: NgramConfig = NgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Train the model on n-gram counts of the full ``text`` per ``lang``, skipping rows where either is null.

    Duplicate rows are each counted. Model size depends only on the number of languages and is validated up front.
    """
    examples = examples.select("lang", "text").dropna()
    max_languages = _MAX_MODEL_BYTES // (4 << features.bits)
    doc_counts = dict(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {features.bits} bits per bucket"
        )
    languages = sorted(doc_counts)
    partial_sums = map_batches(
        examples,
        partial(_count_ngrams, features=features),
        "lang string, bucket int, n bigint",
    )
    sums = partial_sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages), 2**features.bits), np.float32)
    language_indices = pc.index_in(sums["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), sums["bucket"].to_numpy()] = sums[
        "n"
    ].to_numpy()
    # Buckets never seen in training carry no signal, so they keep a weight of zero for every language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=float)
    )
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), counts, features)


def _predict(texts: pa.Array, model: LanguageModel) -> BatchColumns:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    codes, offsets, has_letter = _normalize_code_points(texts)
    scores = np.zeros((len(model.languages), len(texts)))
    for packed_keys in _hashed_ngrams(codes, offsets, model.features):
        # Multiply the model by a sparse count matrix, where each run of equal ``text_ids`` is one row.
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        text_ids = packed_keys >> model.features.bits
        buckets = packed_keys & 2**model.features.bits - 1
        run_starts = np.flatnonzero(run_start_mask(text_ids))
        for language_scores, log_likelihoods in zip(scores, model.log_likelihoods):
            language_scores[text_ids[run_starts]] += np.add.reduceat(
                log_likelihoods.take(buckets) * counts, run_starts
            )
    # Each character is counted once per n-gram length, so rescale to avoid an overconfident posterior.
    logits = model.log_priors[:, None] + scores / len(model.features.lengths)
    predictions = np.where(has_letter, logits.argmax(axis=0), len(model.languages))
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return [
        pa.array([*model.languages, UNDETERMINED]).take(predictions),
        posterior * has_letter,
    ]


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, each full text's most likely language (``lang_pred``) and its posterior (``score``).

    The model is broadcast, so there is no shuffle. Ties go to the language that sorts first. Texts that are null or
    have no letters get ``und`` with a score of 0, as do all texts if the model has no languages. Each row is scored
    independently. Output columns replace ``carry`` columns of the same name, and empty input returns no rows.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )
    model_without_weights = model._replace(log_likelihoods=None)

    def predict(texts: pa.Array) -> BatchColumns:
        return _predict(
            texts,
            model_without_weights._replace(log_likelihoods=broadcast_weights.value),
        )

    return with_text_metrics(
        documents, predict, "lang_pred string, score double", carry
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds, holding out the other."""
    documents = read_table(spark, sf_dir)
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
