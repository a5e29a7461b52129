"""Tests for the quality rules against a brute-force reference and the sample dataset's labels."""

from collections import Counter

from pyspark.sql import functions as F

from airtally.llm.corpus import read_table
from airtally.llm.quality import evaluate_quality, quality_rules
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
    split_words,
)

QUALITY_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
    "base_failed",
    "dup_3gram_chars",
    "dup_10gram_chars",
)


def find_repeated_words(words: list[str], ngram_size: int) -> list[str]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    covered_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }
    return [words[position] for position in covered_positions]


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    n_repeat_words = len(find_repeated_words(words, 8))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(duplicate_lines),
        len("".join(split_words(" ".join(duplicate_lines)))),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        len("".join(find_repeated_words(words, 3))),
        len("".join(find_repeated_words(words, 10))),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_edge_case_corpus(),
        (5000, "é a\n\n \n \né a\né a\r\né  a\n<b>#1</b> | 5% & $2*"),
    ]
    quality_df = evaluate_quality(
        with_clashing_columns(make_documents_df(spark, rows)),
        carry=("doc_id", "kept", "n_words"),
    )
    assert collect_multiset(quality_df, *QUALITY_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_failed_rules_are_listed_in_reasons(spark):
    repeated_lines_text = "\n".join(
        f"{generate_text(n, 2)}\nsubscribe-to-our-newsletter" for n in range(12)
    )
    repeated_ngrams_text = " ".join(
        f"{generate_text(n, 1)}{n} buy cheap watches" for n in range(20)
    )
    rows = [
        (1, generate_text(1, 20)),
        (2, generate_text(1, 19)),
        (3, repeated_lines_text),
        (4, repeated_ngrams_text),
        (5, generate_text(2, 50).replace(" ", " | ")),
    ]
    assert collect_multiset(
        evaluate_quality(make_documents_df(spark, rows)),
        "doc_id",
        "base_failed",
        "kept",
        "reasons",
    ) == Counter(
        [
            (1, False, True, ()),
            (2, True, False, ("too_short",)),
            (3, False, False, ("repeated_lines",)),
            (4, False, False, ("repeated_3grams",)),
            (5, False, False, ("symbols",)),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_multiset(
            evaluate_quality(make_documents_df(spark, [])), *QUALITY_COLUMNS
        )
        == {}
    )


def test_quality_rules_match_brute_force(spark, corpus_dir, corpus_rows):
    assert collect_multiset(
        quality_rules(spark, corpus_dir), *QUALITY_COLUMNS
    ) == Counter(brute_force_quality_metrics(*row) for row in corpus_rows)


def test_kept_flag_agrees_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = (
        quality_rules(spark, data_dir)
        .filter("NOT base_failed")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.99
    assert pass_rate_by_label[0] <= 0.2
