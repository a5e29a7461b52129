"""Licence detection: logistic regression predicts each paragraph's licence family, and template matching confirms it.

The scan uses only DataFrame expressions. The model is fitted with MLlib on a bounded-size training set, then applied as
a literal array of weights.
"""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import license_notices as notices
from airtally.llm.corpus import bounded_sample, with_document_keys, read_table
from airtally.tables.scratch import materialize

FAMILIES = (
    notices.UNKNOWN,
    *sorted({*notices.LICENSE_NAMES, *notices.LICENSE_SENTENCES}),
)

# Match a blank line or a line break after the end of a sentence, so hard-wrapped notices are not split.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_MIN_TEMPLATE_MATCH = 0.8
# Data augmentation: each labelled paragraph appears once unchanged, and several times with features dropped and added.
_VARIANTS, _CALIBRATION_VARIANTS = 8, 2
_LOST_ONE_IN, _STRAY_FEATURES = 10, 2
_TEMPERATURES = (0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class _LinearModel(NamedTuple):
    """One intercept per family, and the feature-by-family weight matrix flattened in row-major order."""

    intercepts: list[float]
    weights: list[float]

    def logits(self) -> Column:
        """Return one logit per family, computed from the paragraph's ``features`` column."""
        weights = _large_literal(self.weights, "array<double>")
        num_classes = len(FAMILIES)
        return F.aggregate(
            "features",
            _large_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(
                acc,
                F.slice(weights, feature * num_classes + 1, num_classes),
                lambda a, b: a + b,
            ),
        )


def _large_literal(values: Iterable, data_type: str) -> Column:
    """Build a large literal from JSON, which the optimiser parses once through constant folding."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def _literal_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_large_literal(rows, f"array<struct<{schema}>>"))
    )


def _build_notices_df(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    rows = (
        {"number": i, "label": FAMILIES.index(family), "paragraph": text}
        for i, (family, text) in enumerate(texts)
    )
    return _literal_df(spark, rows, "number: bigint, label: int, paragraph: string")


def _extract_ngrams(paragraphs: DataFrame, *keys: str) -> DataFrame:
    """Return the key columns and one ``ngram`` row per lowercased word unigram and bigram in each ``paragraph``."""
    normalized = F.replace(F.lower("paragraph"), F.lit("licence"), F.lit("license"))
    tokenized = paragraphs.select(
        *keys, F.split(normalized, r"[^\p{L}\p{N}]+").alias("word")
    )
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    pairs = tokenized.select(*keys, F.inline(F.arrays_zip("word", next_words)))
    return pairs.select(
        *keys,
        F.explode(F.array("word", F.concat("word", F.lit(" "), "following"))).alias(
            "ngram"
        ),
    )


def _vocabulary(labelled: DataFrame) -> list[str]:
    """Return the sorted n-grams of the labelled paragraphs, excluding those made up only of stop words."""
    ngrams = {
        row.ngram for row in _extract_ngrams(labelled).dropna().distinct().collect()
    }
    return sorted(
        ngram
        for ngram in ngrams
        if not set(ngram.split(" ")) <= {"", *notices.STOP_WORDS}
    )


def _featurize(paragraphs: DataFrame, vocabulary: list[str], *keys: str) -> DataFrame:
    """Return the key columns and sparse ``features``. Paragraphs with no features are dropped before the shuffle."""
    rows = (
        {"ngram": ngram, "feature": index} for index, ngram in enumerate(vocabulary)
    )
    vocabulary_df = _literal_df(
        paragraphs.sparkSession, rows, "ngram: string, feature: int"
    )
    matched = _extract_ngrams(paragraphs, *keys).join(
        F.broadcast(vocabulary_df), "ngram"
    )
    return matched.groupBy(*keys).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _template_features(spark: SparkSession, vocabulary: list[str]) -> Column:
    """Return a nested array literal of each template's features, grouped by family."""
    rows = _featurize(
        _build_notices_df(spark, notices.templates()), vocabulary, "number", "label"
    ).collect()
    by_family = (
        [row.features for row in rows if row.label == label]
        for label in range(len(FAMILIES))
    )
    return _large_literal(by_family, "array<array<array<int>>>")


def _best_template_match(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in the paragraph, or 0 if there are no templates."""
    overlaps = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(template, "features"))
        / F.size(template),
    )
    return F.coalesce(F.array_max(overlaps), F.lit(0.0))


def _build_training_set(
    labelled: DataFrame, background: DataFrame, feature_count: int
) -> DataFrame:
    """Return ``label``, ``variant`` and ``features`` for augmented notices, noise-only negatives and background text."""

    def hash_bucket(salt: Column, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("number", "variant", salt), F.lit(num_buckets)).cast(
            "int"
        )

    noise = F.array_distinct(
        F.array(
            *(hash_bucket(F.lit(-1 - i), feature_count) for i in range(_STRAY_FEATURES))
        )
    )
    perturbed = F.array_union(
        F.filter("features", lambda feature: hash_bucket(feature, _LOST_ONE_IN) > 0),
        noise,
    )
    variants = labelled.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1)))
    )
    augmented = variants.select(
        "label",
        "variant",
        F.when(F.col("variant") > 0, perturbed).otherwise(F.col("features")),
    )
    noise_negatives = variants.filter("number % 4 = 0").select(
        F.lit(0), "variant", noise
    )
    background_negatives = background.select(
        F.lit(0), F.pmod("number", F.lit(_VARIANTS)).cast("int"), "features"
    )
    return (
        augmented.union(noise_negatives)
        .union(background_negatives)
        .toDF("label", "variant", "features")
    )


def _fit(examples: DataFrame, feature_count: int) -> _LinearModel:
    feature_names = [str(feature) for feature in range(feature_count)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names, inputCol="names", outputCol="vector"
    )
    vectors = vectorizer.transform(
        examples.withColumn("names", F.col("features").cast("array<string>"))
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    )
    # Use a single partition: every iteration launches a Spark job, and the training set is small and bounded.
    model = estimator.fit(vectors.coalesce(1))
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray().T.ravel()
    return _LinearModel(intercepts.round(4).tolist(), weights.round(4).tolist())


def _probabilities(
    temperature: Column | float, unknown_shift: Column | float
) -> Column:
    """Return the temperature-scaled softmax of ``logits``, adding ``unknown_shift`` to the unknown class's logit."""
    exps = F.transform(
        "logits",
        lambda logit, i: F.exp(
            logit / temperature + (i == 0).cast("int") * unknown_shift
        ),
    )
    return F.aggregate(
        exps,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda total: F.transform(exps, lambda x: x / total),
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift that minimize log loss on held-out examples."""
    grid = (
        {"temperature": t, "shift": shift}
        for t in _TEMPERATURES
        for shift in _UNKNOWN_LOGIT_SHIFTS
    )
    trials = held_out.select(
        "*",
        F.inline(
            _large_literal(grid, "array<struct<temperature: double, shift: double>>")
        ),
    )
    loss = -F.log(
        F.get(_probabilities(F.col("temperature"), F.col("shift")), F.col("label"))
    )
    losses = (
        trials.groupBy("temperature", "shift").agg(F.avg(loss).alias("loss")).collect()
    )
    return min((row.loss, row.temperature, row.shift) for row in losses)[1:]


def _classify_paragraphs(documents: DataFrame, max_background: int) -> DataFrame:
    """Return ``family``, ``probability`` and ``template_match`` for paragraphs with P(unknown) below 0.5."""
    spark = documents.sparkSession
    keys = ("rank", "tag", "paragraph_no")
    labelled = _build_notices_df(spark, notices.labelled_paragraphs())
    vocabulary = _vocabulary(labelled)
    templates = _template_features(spark, vocabulary)
    paragraph_cols = F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "paragraph"
    )
    paragraphs = _featurize(
        documents.select("rank", "tag", paragraph_cols), vocabulary, *keys
    )
    paragraphs = materialize(paragraphs, "paragraphs", sized_like=documents)

    sample = bounded_sample(paragraphs, max_background, *keys).withColumn(
        "number", F.xxhash64(*keys)
    )
    background = sample.filter(
        _best_template_match(F.flatten(templates)) < _MIN_TEMPLATE_MATCH
    )
    examples = _build_training_set(
        _featurize(labelled, vocabulary, "number", "label"), background, len(vocabulary)
    )
    examples = materialize(examples, "licence-examples")
    is_held_out = F.col("variant") >= _VARIANTS - _CALIBRATION_VARIANTS
    logits = _fit(examples.filter(~is_held_out), len(vocabulary)).logits()
    calibration = _calibrate(
        examples.filter(is_held_out).select("label", logits.alias("logits"))
    )

    label = F.array_position(
        F.slice("chances", 2, len(FAMILIES)), F.col("probability")
    ).cast("int")
    return (
        paragraphs.withColumn("logits", logits)
        # Wrap in explode() to block predicate pushdown, which would make the filter below score each paragraph twice.
        .withColumn("chances", F.explode(F.array(_probabilities(*calibration))))
        .filter(F.get("chances", 0) < 0.5)
        .withColumn("probability", F.array_max(F.slice("chances", 2, len(FAMILIES))))
        .select(
            *keys,
            F.get(F.lit(list(FAMILIES)), label).alias("family"),
            "probability",
            _best_template_match(F.get(templates, label)).alias("template_match"),
        )
    )


def scan_licenses(documents: DataFrame, max_background: int = 4000) -> DataFrame:
    """Detect licence notices in every paragraph of every document.

    The classifier uses word unigrams and bigrams and is trained on ``license_notices``. Up to ``max_background`` corpus
    paragraphs that match no template serve as extra examples of the unknown class. Probabilities are calibrated on
    held-out examples. A prediction is confirmed if the paragraph contains at least 80% of the n-grams in one of that
    family's names or boilerplate sentences.

    Returns ``doc_id`` and

    - ``license``, ``probability`` and ``template_match`` of the first confirmed paragraph, or ``unknown`` and nulls if
      there is none. The first is used because a document states its own licence before any it cites or bundles.
      Proprietary notices have the lowest priority, since many open licences begin with "All rights reserved";
    - ``families``: all confirmed families, sorted;
    - ``n_notices`` and ``n_unconfirmed``: the number of paragraphs with confirmed and unconfirmed predictions.

    Null or empty text is classified as ``unknown``. Each row is classified on its own text, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = with_document_keys(documents)
    is_confirmed = F.col("template_match") >= _MIN_TEMPLATE_MATCH
    is_proprietary = (F.col("family") == notices.PROPRIETARY).alias("grants_nothing")
    notice = F.struct(
        is_proprietary, "paragraph_no", "family", "probability", "template_match"
    )
    findings = (
        _classify_paragraphs(keyed_docs, max_background)
        .groupBy("rank", "tag")
        .agg(
            F.min(F.when(is_confirmed, notice)).alias("best"),
            F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(is_confirmed).alias("n_notices"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    findings = materialize(findings, "licences", sized_like=keyed_docs)
    return (
        keyed_docs.drop("text")
        .join(findings, ["rank", "tag"], "left")
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(notices.UNKNOWN)).alias("license"),
            "best.probability",
            "best.template_match",
            F.coalesce("families", F.array()).alias("families"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("n_notices", "n_unconfirmed")
            ),
        )
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary licence family, its confidence scores, and all families detected."""
    return scan_licenses(read_table(spark, sf_dir)).withColumn(
        "families", F.array_join("families", ",")
    )
