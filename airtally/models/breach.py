"""Predict, twenty minutes into an hour, the probability that an active user exceeds their quota in that hour.

A logistic regression combines the quota used so far with the user's usage in the remainder of previous hours.
To avoid leakage, features use only events from before the prediction time.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    hour_start,
    timestamp_literal,
    to_micros,
    micros_between,
)
from airtally.functions.nulls import coalesce_zero
from airtally.operators.usage import filter_metered_events, with_quota
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import VersionStore, publish_version
from airtally.tables.scratch import materialize, new_scratch_dir

log = logging.getLogger(__name__)

WARN_AFTER = timedelta(minutes=20)


def _features() -> list[Column]:
    def log_scale(value: Column | str) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    history_window = (
        Window.partitionBy("id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    headroom = F.col("quota").cast("double") - F.col("early_bytes")
    avg_log_late_bytes = F.avg(
        log_scale(F.col("usage") - coalesce_zero("early_bytes"))
    ).over(history_window)
    breach_odds = (F.count_if("breached").over(history_window) + 0.5) / (
        F.count_if(~F.col("breached")).over(history_window) + 2
    )
    return [
        log_scale(headroom),
        log_scale("quota"),
        log_scale("early_bytes"),
        log_scale("early_events"),
        F.coalesce(avg_log_late_bytes, log_scale("early_bytes")),
        F.log(breach_odds),
        F.col("last_early_event") / to_micros(WARN_AFTER),
    ]


def build_breach_dataset(events: DataFrame, users: DataFrame) -> DataFrame:
    """Build features and labels for the user-hours that are active and still within quota at prediction time."""
    micros_into_hour = micros_between(hour_start("timestamp"), "timestamp")
    is_early = micros_into_hour < to_micros(WARN_AFTER)
    user_hours = (
        filter_metered_events(events, "id")
        .groupBy("id", hour_start("timestamp").alias("hour_start"))
        .agg(
            F.sum("bytes").alias("usage"),
            F.sum(F.when(is_early, F.col("bytes"))).alias("early_bytes"),
            F.count_if(is_early).alias("early_events"),
            F.max(F.when(is_early, micros_into_hour)).alias("last_early_event"),
        )
    )
    return (
        with_quota(user_hours, users)
        .withColumn("breached", F.col("usage") > F.col("quota"))
        .select(
            "id",
            "hour_start",
            "quota",
            "early_bytes",
            "breached",
            F.array(*_features()).alias("features"),
        )
        .filter(F.col("early_bytes") <= F.col("quota"))
    )


def train_breach_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero example per class as a prior so it is defined even if a class is absent."""
    zero_features = F.array_repeat(F.lit(0.0), len(_features())).alias("features")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        zero_features, F.col("id").cast("boolean")
    )
    augmented = examples.select("features", "breached").union(prior)
    labelled = augmented.select(
        array_to_vector("features").alias("features"),
        F.col("breached").cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labelled)


def predict_breaches(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the examples with ``features`` replaced by the predicted breach ``probability``."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return scored.select(*examples.drop("features").columns, probability)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, breach count, Brier score and area under the ROC curve."""
    labelled = predictions.withColumn("label", F.col("breached").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled)
    has_both_classes = F.bool_or("breached") & ~F.bool_and("breached")
    return labelled.agg(
        F.count("*").alias("cases"),
        F.count_if("breached").alias("breaches"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def run_breach_prediction(
    events: DataFrame, users: DataFrame, split: datetime, output_dir: str
) -> DataFrame:
    """Train on the examples before ``split`` and score the rest; save the model, predictions and metrics."""
    examples = materialize(build_breach_dataset(events, users), "warning-cases")
    is_train = F.col("hour_start") < timestamp_literal(split)
    model = train_breach_model(examples.filter(is_train))
    model_store = VersionStore(events.sparkSession, f"{output_dir}/model")
    model.save(model_store.folder(model_store.unused()))
    predictions = publish_version(
        predict_breaches(model, examples.filter(~is_train)), f"{output_dir}/predictions"
    )
    log.info(
        "prediction quality: %s",
        publish_version(
            evaluate_predictions(predictions), f"{output_dir}/quality"
        ).first(),
    )
    return predictions


def quota_breach_prediction(
    spark: SparkSession,
    data_dir: str,
    split: datetime = datetime(2024, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Return the breach probability for each user-hour from ``split`` onwards that is within quota at minute 20.

    A warning at that point still leaves the user time to reduce their usage.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "breach-prediction")
    return run_breach_prediction(
        dataset.usage_events.read(), dataset.user_metadata.read(), split, output_dir
    )
