"""Detect and handle hot keys: keys with too many rows for one task, such as a gateway shared by many devices.

Distributing a key across tasks requires replication or extra shuffles, so jobs count their keys first and do this
only for the hot ones. Which keys are classified as hot affects a job's query plan, never its result.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Session config for the row count that a key must exceed to be hot.
HOT_KEY_ROWS_CONF = "spark.airtally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# A hot key must also exceed either 1/_FAIR_PARTS of all rows or the most rows that one task should sort.
_FAIR_PARTS, _ALWAYS_HOT_ROWS = 10_000, 10_000_000
# Number of most frequent keys reported per micro-batch, and the name of the observed metric.
_WATCHED_KEYS, _WATCH = 100, "busiest_keys"

Transform = Callable[[DataFrame], DataFrame]
# The hashes of a stream's hot keys; None while they are unknown.
HotKeys = frozenset[int] | None


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def _key_hash_expr(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys as strings, so hashes also match in tables that use a wider key type."""
    return "xxhash64({})".format(", ".join(f"string(`{key}`)" for key in keys))


def build_hot_key_condition(key_hashes: Collection[int], *keys: str) -> Column | None:
    """Build a condition matching the keys with the given hashes, or return None if there are none."""
    return (
        F.expr(f"{_key_hash_expr(keys)} IN ({', '.join(map(str, sorted(key_hashes)))})")
        if key_hashes
        else None
    )


def detect_hot_key_condition(df: DataFrame, *keys: str) -> Column | None:
    """Detect the DataFrame's hot keys and return a condition matching them, or None if there are none.

    This triggers a Spark job that reads only the key columns and shuffles only partial counts of their hashes.
    """
    key_counts = df.groupBy(F.expr(f"{_key_hash_expr(keys)} AS fingerprint")).count()
    skew_threshold = key_counts.selectExpr(
        f"least(sum(count) div {_FAIR_PARTS}, {_ALWAYS_HOT_ROWS})"
    ).scalar()
    hot_rows = key_counts.filter(
        F.col("count")
        > F.greatest(skew_threshold, F.lit(_get_hot_key_threshold(df.sparkSession)))
    ).collect()
    return build_hot_key_condition([row.fingerprint for row in hot_rows], *keys)


def observe_key_frequencies(stream: DataFrame, *keys: str) -> DataFrame:
    """Attach an observed metric with each micro-batch's approximate top keys, for ``get_observed_hot_keys``."""
    return stream.observe(
        _WATCH,
        F.expr(
            f"to_json(approx_top_k({_key_hash_expr(keys)}, {_WATCHED_KEYS})) AS counts"
        ),
    )


def get_observed_hot_keys(
    spark: SparkSession, queries: Sequence[StreamingQuery]
) -> HotKeys:
    """Return the hot key hashes from the queries' recent micro-batches, or None if no key counts were observed."""
    observations = [
        progress.observedMetrics.get(_WATCH)
        for query in queries
        for progress in query.recentProgress
    ]
    key_counts = [
        entry
        for observation in observations
        if observation
        for entry in json.loads(observation.counts or "[]")
    ]
    threshold = _get_hot_key_threshold(spark)
    return (
        frozenset(entry["item"] for entry in key_counts if entry["count"] > threshold)
        if key_counts
        else None
    )


def transform_with_skew_split(
    df: DataFrame, key: str, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply separate per-key transforms to non-hot and hot keys, and union the results.

    ``ordinary`` may shuffle all rows of a key into one task. ``hot`` receives the hot keys' rows and must avoid that.
    """
    is_hot = detect_hot_key_condition(df, key)
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))
