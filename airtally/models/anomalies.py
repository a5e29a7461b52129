"""Anomaly scores for daily user activity, to flag possible abuse or faulty devices.

The baseline is the median and spread of a few features over all user-days. Medians are robust to the
outliers being detected, and each score can be attributed to the feature that contributes most.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import hour_of_day, utc_date
from airtally.operators.usage import filter_metered_events
from airtally.operators.users import largest_quotas
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version
from airtally.tables.scratch import materialize, new_scratch_dir

ANOMALY_THRESHOLD = 4.0
# In a normal distribution, the 95th percentile lies this many standard deviations above the median.
_P95_Z_SCORE = 1.645
# Floor on the spread, so small differences in a near-constant feature do not produce extreme scores.
_MIN_SPREAD = 0.25


def _feature_columns() -> dict[str, Column]:
    """Return the log-scaled features of a user-day. Only high values are anomalous."""
    raw_features = {
        "volume": F.col("total_bytes"),
        "quota_use": F.try_divide(
            F.col("total_bytes") / F.col("active_hours"), "quota"
        ),
        "event_rate": F.col("events") / F.col("active_hours"),
        "active_hours": F.col("active_hours"),
        "apps": F.col("apps"),
        "antennas": F.col("antennas"),
        "negative_bytes": F.col("negative_events"),
    }
    return {
        name: F.when(value >= 0, F.log1p(value)) for name, value in raw_features.items()
    }


def aggregate_user_days(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate activity per user and UTC date, including users missing from ``users``."""
    return (
        filter_metered_events(events, "id")
        .groupBy("id", utc_date("timestamp").alias("usage_date"), "antenna_id", "app")
        .agg(
            F.count("*").alias("events"),
            F.sum("bytes").alias("total_bytes"),
            F.count_if(F.col("bytes") < 0).alias("negative_events"),
            F.bit_or(
                F.call_function("shiftleft", F.lit(1), hour_of_day("timestamp"))
            ).alias("hour_bits"),
        )
        .groupBy("id", "usage_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "total_bytes", "negative_events")
            ),
            F.bit_count(F.bit_or("hour_bits")).cast("long").alias("active_hours"),
            F.count_distinct("app").alias("apps"),
            F.count_distinct("antenna_id").alias("antennas"),
        )
        .join(largest_quotas(users), "id", "left")
    )


def fit_baseline(user_days: DataFrame) -> DataFrame:
    """Return one row per feature (``trait``) with its ``median`` and upper-tail ``spread``."""

    def summarize_feature(name: str, feature: Column) -> Column:
        quantiles = F.percentile_approx(feature, [0.5, 0.95], 2000)
        spread = F.greatest(
            (quantiles[1] - quantiles[0]) / _P95_Z_SCORE, F.lit(_MIN_SPREAD)
        )
        return F.struct(
            F.lit(name).alias("trait"),
            quantiles[0].alias("median"),
            spread.alias("spread"),
        )

    feature_stats = F.array(
        *(
            summarize_feature(name, feature)
            for name, feature in _feature_columns().items()
        )
    )
    return user_days.agg(feature_stats.alias("traits")).select(F.inline("traits"))


def score_days(user_days: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``score`` (the L2 norm of the positive robust z-scores), the top feature as ``reason``, and ``unusual``."""
    features = _feature_columns()
    z_scores = {
        row.trait: F.greatest(
            (features[row.trait] - F.lit(row.median)) / row.spread, F.lit(0.0)
        )
        for row in baseline.collect()
    }
    contributions = [
        F.struct(z_score.alias("excess"), F.lit(name).alias("trait"))
        for name, z_score in z_scores.items()
    ]
    return (
        user_days.withColumn(
            "score", F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
        )
        .withColumn(
            "reason", F.when(F.col("score") > 0, F.greatest(*contributions)["trait"])
        )
        .withColumn("unusual", F.col("score") >= ANOMALY_THRESHOLD)
    )


def run_scoring(events: DataFrame, users: DataFrame, output_dir: str) -> DataFrame:
    """Fit the baseline on all user-days, publish it to ``<output_dir>/model``, and score those days."""
    user_days = materialize(aggregate_user_days(events, users), "user-days")
    return score_days(
        user_days, publish_version(fit_baseline(user_days), f"{output_dir}/model")
    )


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and UTC date with its anomaly ``score`` and main ``reason``."""
    dataset = Dataset(spark, data_dir)
    return run_scoring(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        new_scratch_dir(spark, "user-scores"),
    )
