"""Tests for UTC time functions, ``Hour`` and hourly partition filters."""

import pytest
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import (
    HOUR,
    hour_partition_columns,
    hour_start,
    time_bucket_start,
    utc_date,
)
from airtally.functions.hours import Hour, in_hour_partitions, in_hours
from tests.compare import collect_rows
from tests.samples import at, event, make_df


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-01T00:00:00Z",
        "2024-03-01T01:30:00+01:00",
        "2024-02-29T21:29:59.999-03:30",
    ],
)
def test_parse_truncates_timestamp_to_utc_hour(text):
    assert Hour.parse(text).folder == "year=2024/month=3/day=1/hour=0"


@pytest.mark.parametrize(
    "text",
    ["", "yesterday", "2024-03-01", "2024-03-01T00:00:00", "2023-02-29T00:00:00Z"],
)
def test_parse_rejects_malformed_and_naive_timestamps(text):
    with pytest.raises(ValueError):
        Hour.parse(text)


def test_calendar_columns_ignore_session_time_zone(spark):
    times = [
        at(text)
        for text in (
            "0001-01-01",
            "1969-12-31 23:59:59.5",
            "2024-02-29 23:59:59.999999",
            "00:10",
        )
    ]
    events = make_df(spark, schemas.LAKE_EVENT, *map(event, times))
    calendar_df = events.select(
        hour_start("timestamp"),
        utc_date("timestamp"),
        *hour_partition_columns("timestamp").values(),
    )
    assert collect_rows(calendar_df) == [
        (
            t.replace(minute=0, second=0, microsecond=0),
            t.date(),
            t.year,
            t.month,
            t.day,
            t.hour,
        )
        for t in times
    ]


def test_python_and_spark_partition_values_match_for_any_year(spark):
    hours = [Hour(number) for number in range(-20_000_000, 480_000_000, 7_654_321)]
    hours_df = spark.createDataFrame([(hour.number,) for hour in hours], "number long")
    partition_values = collect_rows(
        hours_df.select(
            *hour_partition_columns(time_bucket_start(F.col("number"), HOUR)).values()
        )
    )
    assert partition_values == [hour.fields for hour in hours]
    assert [Hour.of_folder(hour.folder) for hour in hours] == hours


@pytest.mark.parametrize(
    "numbers", [[], [5], [0, 1, 2, 26, 27], [n * n for n in range(30)]]
)
def test_filters_select_only_requested_hours(spark, numbers):
    hours = [Hour(number) for number in numbers]
    half_hourly_df = spark.range(-4, 1800).withColumn(
        "timestamp", F.timestamp_seconds(F.col("id") * 1800)
    )
    df = half_hourly_df.withColumns(hour_partition_columns("timestamp"))
    expected = [(2 * number + half,) for number in numbers for half in (0, 1)]
    assert collect_rows(df.filter(in_hours("timestamp", hours)), "id") == expected
    assert collect_rows(df.filter(in_hour_partitions(hours)), "id") == expected
