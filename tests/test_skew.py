"""Tests that skew handling redistributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.catalog import QUERIES
from airtally.operators.lookup import fits_broadcast, lookup_join
from airtally.operators.skew import (
    HOT_KEY_ROWS_CONF,
    detect_hot_key_condition,
    get_observed_hot_keys,
    transform_with_skew_split,
)
from airtally.plans.quota.sizing import right_sizes
from airtally.session import session_settings
from airtally.sources.dataset import Dataset
from airtally.streaming.runner import StreamOptions, running
from airtally.tables.scratch import materialize
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture
def facts(spark):
    """Return a fact table of hot and regular keys, with and without a match in the dimension table."""
    row_counts = {"a": 200, "b": 40, "c": 40, "e": 200, None: 200}
    rows = [(key, n % 7) for key, count in row_counts.items() for n in range(count)]
    return spark.createDataFrame(rows, "id string, n int")


@pytest.mark.usefixtures("large_input_plans")
def test_only_frequent_keys_are_hot_including_null(facts):
    assert set(
        collect_rows(facts.filter(detect_hot_key_condition(facts, "id")), "id")
    ) == {("a",), ("e",), (None,)}
    assert detect_hot_key_condition(facts, "id", "n") is None


def test_uniform_keys_are_not_hot_even_with_a_zero_threshold(spark):
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "0"}):
        assert detect_hot_key_condition(spark.range(20_000), "id") is None


@pytest.mark.usefixtures("large_input_plans")
def test_skew_split_routes_each_row_to_exactly_one_branch(facts):
    def count_with_label(label):
        return lambda df: df.groupBy("id", F.lit(label).alias("way")).count()

    assert collect_rows(
        transform_with_skew_split(
            facts, "id", count_with_label("ordinary"), count_with_label("hot")
        )
    ) == [
        (None, "hot", 200),
        ("a", "hot", 200),
        ("b", "ordinary", 40),
        ("c", "ordinary", 40),
        ("e", "hot", 200),
    ]


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(spark, facts, how):
    dimension = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None), ("d", 4), (None, 5)], "id string, x int"
    )
    assert collect_rows(lookup_join(facts, dimension, "id", how)) == collect_rows(
        facts.join(dimension, "id", how)
    )


@pytest.mark.usefixtures("large_input_plans")
def test_hot_key_matches_a_join_key_of_a_wider_type(spark):
    assert (
        lookup_join(
            spark.range(500).selectExpr("1 AS id", "id AS n"), spark.range(3), "id"
        ).count()
        == 500
    )


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize(
    "other_column", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_lookup_spreads_a_hot_key_across_partitions(spark, other_column):
    df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "'hot' AS key", f"{other_column} AS other"
    )
    df = materialize(df, "facts")
    dimension = spark.createDataFrame([("hot",)], "key string")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.minPartitionNum": "64",
        },
    ):
        partition_sizes = Counter(
            collect_rows(
                lookup_join(df, dimension, "key").select(F.spark_partition_id())
            )
        )
    assert sum(partition_sizes.values()) == 6400
    assert max(partition_sizes.values()) < 3200


def test_only_dimensions_within_the_threshold_are_broadcast(spark):
    with_stats = materialize(spark.range(10_000), "dimension")
    without_stats = spark.createDataFrame([(1,)] * 50, "id long")
    assert fits_broadcast(with_stats) and fits_broadcast(without_stats)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(with_stats) and not fits_broadcast(without_stats)


@pytest.mark.usefixtures("large_input_plans")
def test_stream_spreads_a_hot_key_before_and_after_it_is_detected(spark, storage):
    spark.range(6400).selectExpr(
        "if(id < 6000, 'hot', string(id)) AS key", "id"
    ).write.parquet(f"{storage}/in")
    stream = spark.readStream.schema("key string, id long").parquet(f"{storage}/in")
    dimension = spark.createDataFrame([("hot",), ("6001",)], "key string")
    hot_keys = None
    for phase in ("blind", "informed"):
        partition_ids = lookup_join(stream, dimension, "key", hot_keys=hot_keys).select(
            F.spark_partition_id().alias("task")
        )
        writer = partition_ids.writeStream.options(
            path=f"{storage}/{phase}", checkpointLocation=f"{storage}/{phase}_progress"
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}), running(
            spark, StreamOptions(), writer
        ) as queries:
            queries[0].awaitTermination()
            hot_keys = get_observed_hot_keys(spark, queries)
        partition_sizes = Counter(
            collect_rows(spark.read.parquet(f"{storage}/{phase}"))
        )
        assert (
            sum(partition_sizes.values()) == 6001
            and max(partition_sizes.values()) < 3000
        )
        assert len(hot_keys) == 1


@pytest.mark.parametrize(
    "name",
    ["antenna_handovers", "app_daily_trend", "usage_sessions", "user_quota_history"],
)
def test_reports_match_sql_when_every_key_is_hot(spark, odd_data, name):
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "0"}):
        assert assert_matches_sql(QUERIES[name](spark, odd_data), name, odd_data) > 0


def test_right_sizing_falls_back_to_a_join_above_max_listed_plans(spark, odd_data):
    data = Dataset(spark, odd_data)
    suggestions = right_sizes(
        data.usage_events.read(), data.user_metadata.read(), max_listed_plans=1
    )
    assert assert_matches_sql(suggestions, "quota_right_sizing", odd_data) > 0
