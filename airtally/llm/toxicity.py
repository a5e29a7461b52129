"""Score toxicity by k-nearest neighbours over TF-IDF cosine similarity, returning the neighbours as evidence.

Abuse is usually a few words in an otherwise ordinary text, so similarity over all words would match by topic. Texts
are therefore compared only on terms that correlate with the label, positively or negatively (Yang and Pedersen, "A
Comparative Study on Feature Selection in Text Categorization", 1997). The rest of each text forms a residual
dimension that no other text shares, so an isolated term in a long text has low similarity to every example. The
search is exact within this feature space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    find,
    mix64,
    lengths_to_segment_ids,
    rolling_hashes,
    run_start_mask,
)
from airtally.llm.batches import Batches, BatchColumns, with_text_metrics, map_batches
from airtally.llm.block_max import BlockMaxIndex, SparseVectors
from airtally.llm.corpus import bounded_sample, in_fold, read_table, with_valid_text
from airtally.llm.forest import build_shingles
from airtally.llm.texts import (
    ALPHANUMERIC_TABLE,
    Texts,
    Words,
    list_lengths,
    to_list_array,
)
from airtally.tables.scratch import materialize

# Longer words also emit prefixes of these lengths as stems, so unseen inflections still match related words.
_STEM_BYTES = (4, 5, 7)
_FAMILY_SHINGLE_WIDTH = 5
_TERM_COUNTS_SCHEMA = "terms array<int>, counts array<int>, n_words bigint"
_CALIBRATION_FOLDS = 5
# Prior slope and intercept, which apply when there are no calibration examples, and the regularization strength.
_PRIOR_CURVE = np.array([4.0, -2.0])
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class KnnConfig:
    """The number of neighbours, and limits on the training sample and feature selection.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. A term needs a G statistic of
    at least ``min_significance`` (by default a p-value of 0.00001) and an odds ratio of at least ``min_odds_ratio``.
    The top terms are kept up to ``max_terms`` or ``max_postings``, which caps the broadcast index (34 bytes per
    posting).

    With only a few toxic examples no term can reach that significance, so the top ``leading_terms`` terms need only
    ``leading_significance`` (a p-value of 0.001).
    """

    k: int = 10
    max_examples: int = 40_000
    min_significance: float = 19.5
    min_odds_ratio: float = 15.0
    max_terms: int = 40_000
    max_postings: int = 2_000_000
    leading_terms: int = 40
    leading_significance: float = 10.83


def _words(texts: pa.Array) -> Words:
    return Texts.of(pc.utf8_lower(texts)).words(ALPHANUMERIC_TABLE)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    word_rows = lengths_to_segment_ids(words.counts)
    row_ids, hashes = [word_rows], [words.hashes()]
    for stem_size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_size)
        row_ids.append(word_rows[long_words])
        hashes.append(
            words._replace(
                starts=words.starts[long_words],
                ends=words.starts[long_words] + stem_size,
            ).hashes()
        )
    return np.concatenate(row_ids), np.concatenate(hashes).view(np.int64)


def _extract_example_features(texts: pa.Array) -> BatchColumns:
    """Return each text's distinct terms and its shingle MinHash, which near-duplicates usually share."""
    words = _words(texts)
    row_ids, hashes = _hash_terms(words)
    encoded = pa.array(hashes).dictionary_encode()
    packed_keys = np.sort(row_ids << 32 | encoded.indices.to_numpy())
    row_ids, term_ids = np.divmod(packed_keys[run_start_mask(packed_keys)], 2**32)
    symbols, shingle_rows, starts = build_shingles(
        words.hashes(), words, _FAMILY_SHINGLE_WIDTH
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        shingle_rows,
        mix64(rolling_hashes(symbols, _FAMILY_SHINGLE_WIDTH)[starts]).view(np.int64),
    )
    return [
        to_list_array(
            encoded.dictionary.take(term_ids),
            np.bincount(row_ids, minlength=len(texts)),
        ),
        min_hashes,
    ]


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> BatchColumns:
    """Return each text's vocabulary term ids in ascending order, their frequencies, and the text's word count."""
    words = _words(texts)
    row_ids, hashes = _hash_terms(words)
    term_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(term_ids >= 0)
    packed_keys, counts = np.unique(
        row_ids[in_vocab] << 32 | term_ids[in_vocab], return_counts=True
    )
    terms_per_row = np.bincount(packed_keys >> 32, minlength=len(texts))
    return [
        to_list_array(packed_keys & 0xFFFFFFFF, terms_per_row),
        to_list_array(counts, terms_per_row),
        words.counts,
    ]


def _tf_idf(
    term_counts: pa.RecordBatch | dict[str, pa.Array], idf: np.ndarray
) -> SparseVectors:
    """Build L2-normalized TF-IDF vectors with sublinear term frequencies, dropping terms whose ``idf`` is 0.

    The norm includes a residual dimension, which is not returned, as if each word were an extra term of weight 1.
    """
    row_ids, term_ids = (
        lengths_to_segment_ids(list_lengths(term_counts["terms"])),
        term_counts["terms"].flatten().to_numpy(),
    )
    weights = (1 + np.log(term_counts["counts"].flatten().to_numpy())) * idf[term_ids]
    row_ids, term_ids, weights = (
        column[weights > 0] for column in (row_ids, term_ids, weights)
    )
    word_counts = term_counts["n_words"].to_numpy()
    norms = np.sqrt(word_counts + np.bincount(row_ids, weights**2, len(word_counts)))
    return SparseVectors(len(norms), row_ids, term_ids, weights / norms[row_ids])


def _sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts with their ``terms``, dropping near-duplicates that would vote twice."""
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = documents.join(
        F.broadcast(bounded_sample(valid_labels, limit, "doc_id")), "doc_id"
    )
    featurized = with_text_metrics(
        labelled,
        _extract_example_features,
        "terms array<bigint>, family bigint",
        ("tag", "toxic"),
    )
    deduplicated = featurized.groupBy("family", "toxic").agg(
        F.expr("min(tag) AS tag"), F.expr("min_by(terms, tag) AS terms")
    )
    candidates = materialize(deduplicated.drop("family"), "examples")
    # Enforce the limit even if many texts share one id.
    sampled = candidates.join(
        F.broadcast(candidates.select("tag").orderBy("tag").limit(limit)),
        "tag",
        "left_semi",
    )
    return sampled.withColumn(
        "calibrates", F.pmod("tag", F.lit(_CALIBRATION_FOLDS)) == 0
    )


def _g_statistic(counts_with_term: list[Column], totals: list[int]) -> Column:
    """Compute the G-test statistic for dependence between a term and the label, from per-label example counts."""

    def x_log_x(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    def scaled_entropy(present: Column, total: int) -> Column:
        return x_log_x(F.lit(total)) - x_log_x(present) - x_log_x(total - present)

    return 2 * (
        scaled_entropy(sum(counts_with_term), sum(totals))
        - sum(map(scaled_entropy, counts_with_term, totals))
    )


def _select_informative_terms(
    examples: DataFrame, config: KnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms selected from all examples, and those selected with the calibration fold held out."""
    conditions = {"clean": "toxic = 0", "toxic": "toxic = 1"}
    conditions |= {
        f"trial_{name}": f"{condition} AND NOT calibrates"
        for name, condition in conditions.items()
    }
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    totals = examples.agg(*counts).first()

    def score_term(is_trial: bool, *names: str) -> Column:
        columns = [F.col(name) for name in names]
        g = _g_statistic(columns, [totals[name] for name in names])
        odds = [
            (F.col(name) + 0.5) / (totals[name] - F.col(name) + 0.5) for name in names
        ]
        meets_odds_ratio = F.greatest(*odds) >= config.min_odds_ratio * F.least(*odds)
        return F.struct(
            F.lit(is_trial).alias("trial"),
            F.when(meets_odds_ratio, g).alias("g"),
            sum(columns).alias("postings"),
        )

    term_scores = F.array(
        score_term(False, "clean", "toxic"),
        score_term(True, "trial_clean", "trial_toxic"),
    )
    top_terms = (
        examples.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*counts)
        .select("term", F.inline(term_scores))
        .filter(F.col("g") >= min(config.min_significance, config.leading_significance))
        .orderBy(F.desc("g"), "term", "trial")
        .take(config.max_terms)
    )
    within_budget = top_terms[
        : np.searchsorted(
            np.cumsum([r.postings for r in top_terms]), config.max_postings, "right"
        )
    ]

    def select_terms(is_trial: bool) -> np.ndarray:
        ranked = [row for row in within_budget if row.trial == is_trial]
        num_significant = sum(row.g >= config.min_significance for row in ranked)
        return np.array(
            sorted(
                row.term for row in ranked[: max(num_significant, config.leading_terms)]
            ),
            np.int64,
        )

    return select_terms(False), select_terms(True)


def _compute_idf(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    doc_freq = np.zeros(vocab_size)
    for term, count in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freq[term] = count
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_freq))


def _with_knn_votes(
    term_counts: DataFrame,
    examples: pa.Table,
    idf: np.ndarray,
    k: int,
    passthrough_col: str,
) -> DataFrame:
    """Return ``passthrough_col``, the neighbours as ``evidence``, and their vote ``margin`` (-1 to 1; 0 if none)."""
    columns = {name: examples[name].combine_chunks() for name in examples.column_names}
    index = BlockMaxIndex.of(_tf_idf(columns, idf), len(idf))
    model = (
        tuple(index),
        idf,
        columns["doc_id"].to_numpy(),
        columns["toxic"].to_numpy(),
    )
    broadcast_model = term_counts.sparkSession.sparkContext.broadcast(model)

    def compute_votes(batches: Batches) -> Iterator[BatchColumns]:
        index_arrays, term_weights, doc_ids, labels = broadcast_model.value
        for batch in batches:
            neighbours, cosines = BlockMaxIndex(*index_arrays).nearest(
                _tf_idf(batch, term_weights), k
            )
            found = neighbours >= 0
            neighbours = neighbours[found]
            cosines = np.minimum(cosines[found], 1)
            neighbour_counts = found.sum(axis=1)
            # Weight votes by similarity / distance: 10 for an identical text, 0 for an unrelated one.
            weights = cosines / (1.1 - cosines)
            row_ids = lengths_to_segment_ids(neighbour_counts)
            net_votes = np.bincount(
                row_ids, weights * (2 * labels[neighbours] - 1), len(batch)
            )
            margin = net_votes / (1 + np.bincount(row_ids, weights, len(batch)))
            fields = {
                "doc_id": doc_ids[neighbours],
                "toxic": labels[neighbours],
                "cosine": cosines,
            }
            yield [
                batch[passthrough_col],
                margin,
                to_list_array(
                    pa.StructArray.from_arrays(fields.values(), list(fields)),
                    neighbour_counts,
                ),
            ]

    evidence_type = "array<struct<doc_id: bigint, toxic: int, cosine: double>>"
    schema = f"{passthrough_col} bigint, margin double, evidence {evidence_type}"
    return map_batches(
        term_counts.select(passthrough_col, "terms", "counts", "n_words"),
        compute_votes,
        schema,
    )


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the non-negative slope and the intercept that map margins to probabilities."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = inputs.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_CURVE
        )
        hessian = inputs.T * (
            predicted * (1 - predicted)
        ) @ inputs + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score each full text by a weighted vote of its nearest examples from ``labels`` (``doc_id``, ``toxic``).

    Vote margins are calibrated to probabilities on a held-out fifth of the examples, which is scored against the
    remaining examples using terms selected from those alone. A score depends only on the row's text.

    Returns ``doc_id``, ``score``, ``predicted`` (1 if the score is at least 0.5) and ``evidence``: up to ``k``
    examples with their label and cosine similarity, nearest first, with ties broken by id.

    A text with no informative term, such as a null or empty one, has no evidence and gets the base rate fitted for
    such texts, or 0.12 if there are no labels. Null labels and labels with a null id are ignored, and an id with
    conflicting labels counts as toxic. Duplicate rows get equal scores. Other columns are ignored, and empty input
    returns no rows.
    """
    tagged_docs = with_valid_text(
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("tag"), "text")
    )
    examples = _sample_labelled_examples(tagged_docs, labels, config.max_examples)
    terms, trial_terms = _select_informative_terms(examples, config)
    vocabulary = np.union1d(terms, trial_terms)
    term_counts = with_text_metrics(
        tagged_docs,
        lambda texts: _count_terms(texts, vocabulary),
        _TERM_COUNTS_SCHEMA,
        ("doc_id", "tag"),
    )
    term_counts = materialize(term_counts, "term-counts")
    idf = _compute_idf(term_counts, len(vocabulary))
    final_idf, trial_idf = (
        idf * (find(selected, vocabulary) >= 0) for selected in (terms, trial_terms)
    )

    labelled = term_counts.join(
        F.broadcast(examples.drop("terms")), "tag"
    ).dropDuplicates(["tag"])
    labelled = materialize(labelled, "examples", sized_like=term_counts)
    all_examples = labelled.toArrow().sort_by(
        [("doc_id", "ascending"), ("tag", "ascending")]
    )
    train_examples = all_examples.filter(pc.invert(all_examples["calibrates"]))
    calibration = (
        _with_knn_votes(
            labelled.filter("calibrates"), train_examples, trial_idf, config.k, "toxic"
        )
        .drop("evidence")
        .toArrow()
    )
    slope, intercept = fit_sigmoid(
        calibration["margin"].to_numpy(), calibration["toxic"].to_numpy()
    )

    score = 1 / (1 + F.exp(-round(slope, 6) * F.col("margin") - round(intercept, 6)))
    return _with_knn_votes(
        term_counts, all_examples, final_idf, config.k, "doc_id"
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, training on four of five folds of the labels."""
    held_out = in_fold(0, folds=5)
    scored = score_toxicity(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    nearest_cols = [
        F.get("evidence", 0)[name].alias(f"nearest_{name}")
        for name in ("doc_id", "toxic", "cosine")
    ]
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", *nearest_cols
    )
