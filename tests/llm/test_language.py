"""Tests for language identification against a reference naive Bayes model and on held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.llm.corpus import read_table
from airtally.llm.language import (
    NgramConfig,
    identify_languages,
    language_id,
    train_language_model,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "lang string, text string"
# Two synthetic languages. One text is long enough to be hashed in multiple chunks.
EXAMPLES = [
    ("aa", generate_text(1, 30_000, ("ka", "lo", "mi"))),
    ("aa", "Kalo, MI!"),
    ("bb", generate_text(2, 300, ("ka", "ré", "mu"))),
    (None, "kalo"),
    ("cc", None),
]


def count_ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


def test_posteriors_match_unhashed_naive_bayes(spark):
    counts_by_lang = {
        "aa": count_ngrams(EXAMPLES[0][1]) + count_ngrams(EXAMPLES[1][1]),
        "bb": count_ngrams(EXAMPLES[2][1]),
    }
    vocabulary = {*counts_by_lang["aa"], *counts_by_lang["bb"]}
    priors = {"aa": 2 / 3, "bb": 1 / 3}

    def predict_expected(text: str) -> tuple[str, float]:
        scores = dict(priors)
        for lang, counts in counts_by_lang.items():
            for ngram in filter(vocabulary.__contains__, count_ngrams(text).elements()):
                scores[lang] *= math.cbrt(
                    (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                )
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )

    rows = list(enumerate(["ka", "KA, ka 12", "m", "Ré", "zzz", "kalo mu"]))
    model = train_language_model(spark.createDataFrame(EXAMPLES, SCHEMA))
    predictions = (
        identify_languages(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        predict_expected(text) for _, text in rows
    ]


def test_only_texts_without_letters_are_undetermined(spark):
    rows = [*make_edge_case_corpus(), (5000, "12 %! ² Ⅷ ́ 🙂"), (5001, "語")]
    model = train_language_model(spark.createDataFrame(EXAMPLES, SCHEMA))
    predictions_df = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows)),
        model,
        carry=("doc_id", "score"),
    )
    flags_df = predictions_df.selectExpr(
        "doc_id",
        "lang_pred IN ('aa', 'bb') AS named",
        "score BETWEEN 0.5 AND 1 AS sure",
    )
    assert collect_multiset(flags_df, "*") == Counter(
        (doc_id, *2 * [any(map(str.isalpha, text or ""))]) for doc_id, text in rows
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert collect_multiset(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_model), "*"
    ) == {(1, "und", 0.0): 1}
    assert (
        collect_multiset(
            identify_languages(make_documents_df(spark, []), empty_model), "*"
        )
        == {}
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            spark.createDataFrame(EXAMPLES, SCHEMA), NgramConfig(bits=26)
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = (
        language_id(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        >= 0.98
    )
